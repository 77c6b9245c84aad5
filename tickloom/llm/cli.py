"""CLI for the corpus operators. Each command reads a Parquet table and writes a new one."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.cli.commands import CommandRegistry, arg
from tickloom.llm import (
    chats,
    extraction,
    jaccard,
    mixing,
    pieces,
    quality,
    search,
    sharding,
    token_counts,
    toxicity,
)
from tickloom.session import build_session

commands = CommandRegistry()

_TABLE_ARGS = (
    arg("input", "Parquet table to read"),
    arg("output", "new folder for the result"),
)
_LABELS_ARG = arg("labels", "Parquet table of doc_id and its labels")
_DROP_ARG = arg(
    "--drop", "write only the documents that pass, unchanged", action="store_true"
)
_MODEL_FILE_ARG = arg("model_file", "SentencePiece model")


def _weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)


@commands(*_TABLE_ARGS)
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text from web pages and drop the HTML."""
    pages = spark.read.parquet(args.input)
    return extraction.extract_text(pages, extraction.fit_extractor(pages)).drop("html")


@commands(*_TABLE_ARGS, _LABELS_ARG, _DROP_ARG)
def judge_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate document quality with count-based rules and a classifier fitted on the labels."""
    docs = spark.read.parquet(args.input)
    model = quality.fit_quality(docs, spark.read.parquet(args.labels))
    return (quality.drop_low_quality if args.drop else quality.judge_quality)(
        docs, model
    )


@commands(*_TABLE_ARGS, _LABELS_ARG, _DROP_ARG)
def score_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents and detect toxic spans with a model fitted on the labels."""
    docs = spark.read.parquet(args.input)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(args.labels))
    return (toxicity.drop_toxic if args.drop else toxicity.score_toxicity)(docs, model)


@commands(
    *_TABLE_ARGS,
    arg("--width", "words per shingle", type=int, default=5),
    arg("--threshold", "the Jaccard similarity that links", type=float, default=0.8),
    _DROP_ARG,
)
def near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster near-duplicate documents."""
    operator = jaccard.drop_near_duplicates if args.drop else jaccard.jaccard_classes
    return operator(spark.read.parquet(args.input), args.width, args.threshold)


@commands(
    *_TABLE_ARGS,
    arg(
        "weights",
        "the weight of each source",
        nargs="+",
        type=_weight,
        metavar="SOURCE=WEIGHT",
    ),
    arg(
        "--budget",
        "size of the mix, in corpora",
        type=float,
        default=mixing.Recipe.budget,
    ),
    arg(
        "--max-epochs",
        "most passes over a source",
        type=float,
        default=mixing.Recipe.max_epochs,
    ),
    arg("--seed", "chooses the sample", type=int, default=mixing.Recipe.seed),
    arg("--size", "column of sizes, such as n_tokens; by default words are counted"),
    arg("--quality", "column of sampling weights, such as probability"),
)
def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsample or downsample each source to its target weight."""
    config = mixing.Recipe(dict(args.weights), args.budget, args.max_epochs, args.seed)
    columns = (name and col(name) for name in (args.size, args.quality))
    return mixing.mix_sources(spark.read.parquet(args.input), config, *columns)


@commands(*_TABLE_ARGS)
def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of longer ones."""
    return chats.format_chats(spark.read.parquet(args.input))


@commands(*_TABLE_ARGS, arg("tokenizer_file", "JSON file of the tokenizers library"))
def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tokens in each document."""
    return token_counts.count_tokens(
        spark.read.parquet(args.input), args.tokenizer_file
    )


@commands(*_TABLE_ARGS, _MODEL_FILE_ARG)
def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace text with its SentencePiece token IDs."""
    return pieces.encode_pieces(spark.read.parquet(args.input), args.model_file).drop(
        "text"
    )


@commands(*_TABLE_ARGS, _MODEL_FILE_ARG)
def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace SentencePiece token IDs with the decoded text."""
    return pieces.decode_pieces(spark.read.parquet(args.input), args.model_file).drop(
        "token_ids"
    )


@commands(*_TABLE_ARGS, arg("n_shards", "how many shards to write", type=int))
def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle documents into shards of roughly equal byte size and print the shard sizes."""
    sharded = sharding.assign_shards(spark.read.parquet(args.input), args.n_shards)
    sharding.write_shards(sharded, args.output).orderBy("shard").show()


@commands(
    *_TABLE_ARGS,
    arg("queries", "Parquet table of the embeddings to search for"),
    arg("--k", "results per query", type=int, default=10),
    arg("--scale", "components become floor(scale * x)", type=float, default=1024),
)
def nearest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    vectors = search.quantize_embeddings(spark.read.parquet(args.input), args.scale)
    queries = search.quantize_embeddings(spark.read.parquet(args.queries), args.scale)
    return search.search(search.build_index(vectors), queries, args.k)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand."""
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    commands.add_to(parser.add_subparsers(required=True, metavar="COMMAND"))
    args = parser.parse_args(argv)
    result = args.run(spark or build_session(f"tickloom {args.run.__name__}"), args)
    if result is not None:
        result.write.parquet(args.output)
