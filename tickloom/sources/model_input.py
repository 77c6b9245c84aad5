"""Readers that load the minute market table as input for the price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tickloom.sources.tables import is_landed_table, read_landed_table

MODEL_CSV_SCHEMA = "minute_text string, dominance double, cap double, price double"


def read_model_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read ``model_rows`` from a landed table or from CSV files of minute, dominance, cap, price.

    Columns are taken by position. A header line reads as a row without a valid minute, so a
    result folder can be used just as it was written. Rows of files also get ``written_at``,
    since their ``row_id`` does not tell which file was appended last.
    """
    if is_landed_table(location):
        return read_landed_table(spark, location, "model_rows")
    return spark.read.csv(location, MODEL_CSV_SCHEMA).select(
        monotonically_increasing_id().alias("row_id"),
        "*",
        col("_metadata.file_modification_time").alias("written_at"),
    )


def read_minute_market(spark: SparkSession, result_dir: str) -> DataFrame:
    """Read a minute market table from a result directory of CSV files with headers."""
    schema = "minute_label string, dominance double, cap double, price double"
    return spark.read.csv(result_dir, schema, header=True, mode="FAILFAST")
