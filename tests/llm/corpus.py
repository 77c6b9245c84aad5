"""Small test corpora and helpers. All texts, labels and toxic examples are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_table
from tests.rows import make_df
from tickloom.sources.tables import table_path

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces,\ttabs\r\nand a trailing one ",
    "no\u00a0break\u2003spaces \u3000\n\n\u0085 \x1c here",
    "ΟΔΟΣ İstanbul cafe\u0301 ǅ ß 漢字かな 😀👍🏽 \x00 end",
    "it's <|endoftext|> and<|startoftext|>glued <s> </s> <unk> <0x41> 1,234.5!?",
    "a" * 3_000 + " " * 70 + "b",
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_long_text(n_words: int = 150_000) -> str:
    """Return a deterministic text that by default exceeds the batch slice size."""
    return " ".join(generate_words(random.Random(0), n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect ``column`` into a list, sorted by ``order_by``."""
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "embeddings", "conversations", "pages"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_corpus_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of a SQL query against the corpus tables."""
    assert_same_table(df.toArrow(), run_corpus_sql(query, data_dir))


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append columns set to the literal "mine", for testing column name collisions."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))
