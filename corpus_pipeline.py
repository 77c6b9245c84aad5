"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory
containing the ``documents`` and ``labels`` tables. Each stage consumes the full output of the
previous one, and all but the last preserve the documents schema.

Edge cases: every stage accepts edge-case rows and handles them as its operator's docstring
describes. In an end-to-end run, null and empty texts fail the quality rules, the Jaccard join
deduplicates repeated rows, and a null source is mixed like any other. Long texts are never
truncated, empty input produces empty output, and extra columns pass through the first four stages
unchanged, regardless of their names. A document sampled twice appears twice in the output, with
the same ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.frames import load, ensure_min_parallelism, materialize
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.mixing import Recipe, mix_sources
from tickloom.llm.pieces import encode_pieces
from tickloom.llm.quality import drop_low_quality, fit_quality
from tickloom.llm.queries import PIECE_MODEL, tokenizer_path, training_labels
from tickloom.llm.toxicity import drop_toxic, fit_toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the quality classifier."""
    return drop_low_quality(
        ensure_min_parallelism(docs), fit_quality(docs, training_labels(spark, sf_dir))
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted toxicity probability exceeds 0.5."""
    return drop_toxic(
        ensure_min_parallelism(docs), fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight."""
    return mix_sources(docs, Recipe())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    encoded_df = encode_pieces(
        ensure_min_parallelism(docs), tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "source", "n_tokens", "token_ids", "lossless")


STAGES = [
    ("quality_rules", keep_good),
    ("toxicity", keep_harmless),
    ("jaccard_join", keep_distinct),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
