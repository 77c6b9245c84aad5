"""Named queries over a corpus directory, each a function of ``(spark, data_dir)``.

Each query applies one operator to a full table with production settings. Queries expressible in
SQL are followed by a ``*_SQL`` DuckDB reference query, which the tests compare against.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from tickloom.llm.chats import format_chats
from tickloom.llm.extraction import extract_text, fit_extractor
from tickloom.llm.frames import load, ensure_min_parallelism, text_or_empty
from tickloom.llm.jaccard import jaccard_classes
from tickloom.llm.mixing import WORD_PATTERN, Recipe, plan_mix
from tickloom.llm.pieces import encode_pieces
from tickloom.llm.quality import fit_quality, judge_quality
from tickloom.llm.search import build_index, quantize_embeddings, search
from tickloom.llm.sharding import assign_shards
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

N_SHARDS = 24
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mix of 150% of the corpus size."""
    return plan_mix(load(spark, data_dir, "documents"), Recipe())


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer conversation."""
    return format_chats(load(spark, data_dir, "conversations"))


CHAT_TEXTS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, -1) AS turn, coalesce(role, 'unknown') AS role,
        '<|im_start|>' || coalesce(role, 'unknown') || chr(10) AS header,
        coalesce(text, '') || '<|im_end|>' || chr(10) AS body
    FROM conversations
),
placed AS (
    SELECT *, sum(length(header || body)) OVER so_far::INT AS stop,
        string_agg(header || body, '') OVER so_far AS text, count(*) OVER so_far AS n_so_far,
        count(*) OVER (PARTITION BY conv_id) AS n_turns
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn, role)
),
whole AS (
    SELECT conv_id, n_turns, arg_max(text, n_so_far) AS text, coalesce(list(
        {'start': (stop - length(body))::INT, 'end': stop} ORDER BY stop
    ) FILTER (role = 'assistant'), []) AS loss_spans
    FROM placed GROUP BY conv_id, n_turns
)
SELECT min(conv_id) AS conv_id, 0 AS part, n_turns, count(*) AS n_copies, text, loss_spans
FROM whole WHERE text NOT IN (SELECT text FROM placed WHERE n_so_far < n_turns)
GROUP BY n_turns, text, loss_spans"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size."""
    docs = load(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2,048-token context window."""
    counts = count_tokens(
        _load_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the 80% training split."""
    return load(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, fitting only on the training labels."""
    model = fit_toxicity(
        load(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return score_toxicity(_load_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_classes(_load_documents(spark, data_dir), width=4, threshold=0.85)


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}'
    ) AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (s) WHERE a <> b GROUP BY a, b
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and classifier."""
    model = fit_quality(
        load(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_docs = judge_quality(_load_documents(spark, data_dir), model)
    return scored_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th ``vec_id``, excluding itself."""
    vectors = quantize_embeddings(load(spark, data_dir, "embeddings"), scale=1024)
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip losslessly."""
    encoded = encode_pieces(
        _load_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "lossless")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_text(ensure_min_parallelism(pages), fit_extractor(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
