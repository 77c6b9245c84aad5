"""Landed tables: raw source data as Parquet, with ids and fetch times added at ingestion."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "trades": (
        "trade_id bigint, venue string, currency string, ts timestamp, price double, "
        "amount double, loaded_on date"
    ),
    "tick_lines": "line_id bigint, file_name string, line_text string",
    "vendor_trades": (
        "record_id bigint, file_no int, time_text string, price_text string, amount_text string"
    ),
    "feed_messages": (
        "msg_id bigint, received_at timestamp, channel_id bigint, seq_no bigint, kind string, "
        "currency string, ts timestamp, price double, amount double, detail string"
    ),
    "fx_minutes": "pair string, epoch_s bigint, ratio double",
    "fx_hourly": "pair string, epoch_s bigint, ratio double",
    "fx_documents": "document_id bigint, pair string, fetched_at timestamp, body string",
    "dominance": "ts timestamp, pct double",
    "market_cap": "ts timestamp, cap double",
    "series_payloads": (
        "fetch_id bigint, data_key string, window_start_ms bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "model_rows": "row_id bigint, minute_text string, dominance double, cap double, price double",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the landed table ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_landed_table(location: str) -> bool:
    """Return whether ``location`` is a landed table (``*.parquet``) rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_landed_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the Parquet data at ``location`` with the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(location)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed table from ``data_dir``."""
    return read_landed_table(spark, table_path(data_dir, table), table)


def read_landed_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read several landed tables from ``data_dir``, in the order given."""
    return [load(spark, data_dir, table) for table in tables]


def stream_landed_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a landed table, or a directory of Parquet files, with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_landed_table(location):
        return reader.parquet(location)
    # A landed table may be a single file, which the streaming file source only accepts as a glob.
    # The source does not fail on an unmatched glob, so validate the path with a batch read first.
    read_landed_table(spark, location, table)
    parent, slash, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, via Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
