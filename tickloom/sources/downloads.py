"""Readers and parsers for downloaded JSON: daily rate documents and per-day series responses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer, when, xxhash64

from tickloom.functions.columns import compute_once
from tickloom.functions.json import (
    allow_duplicate_keys,
    integer_at,
    get_array_field,
    number_at,
)
from tickloom.sources.files import (
    source_file_name,
    extract_currency_pair,
    repartition_if_needed,
)
from tickloom.sources.tables import SCHEMAS, is_landed_table, read_landed_table

# JSON field names in a rate document.
RATE_LIST = "HistoricalPoints"
RATE_TIME = "PointInTime"
RATE_VALUE = "InterbankRate"


class SeriesKeys(NamedTuple):
    """The data keys that identify the two series in requests and responses."""

    dominance: str = "coin"
    cap: str = "market_cap_by_available_supply"


def read_rate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read ``fx_documents`` rows from a landed table or from files such as ``EURUSD-april.json``.

    Each file holds one document, possibly multiline. ``fetched_at`` is the file's modification
    time, and ``document_id`` is a hash of the file name and that time, so it is stable across runs.
    """
    if is_landed_table(location):
        return read_landed_table(spark, location, "fx_documents")
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(location, wholetext=True).select(
        xxhash64("_metadata.file_name", modified_at).alias("document_id"),
        extract_currency_pair(source_file_name()).alias("pair"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
    )


def read_series_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Read ``series_payloads`` rows from a landed table or from a downloader's JSON Lines log."""
    if is_landed_table(location):
        return read_landed_table(spark, location, "series_payloads")
    reader = spark.read.options(mode="FAILFAST", timeZone="UTC")
    return reader.json(location, SCHEMAS["series_payloads"])


def parse_series_payload() -> Column:
    """Extract the array under a series response's data key, or null if the request failed."""
    is_success = col("http_status").between(200, 299)
    return when(is_success, get_array_field(col("body"), col("data_key")))


def _explode_points(downloads: DataFrame, points: Column) -> DataFrame:
    """Explode ``points`` to one row per ``element``; a null or empty array yields a null one."""
    allow_duplicate_keys(downloads.sparkSession)
    return (
        repartition_if_needed(downloads)
        .withColumn("points", compute_once(points))
        .withColumn("readable", col("points").isNotNull())
        .select("*", posexplode_outer("points").alias("point_no", "element"))
        .drop("body", "points")
    )


def rate_points(documents: DataFrame) -> DataFrame:
    """Explode each document body into one ``(readable, point_no, epoch_ms, ratio)`` row per point.

    Every document keeps at least one row, so a single parse yields both the points
    (``epoch_ms`` not null) and the report of documents that are not ``readable``.
    """
    return (
        _explode_points(documents, get_array_field(col("body"), lit(RATE_LIST)))
        .withColumn("epoch_ms", integer_at("element", f"$.{RATE_TIME}"))
        .withColumn("ratio", number_at("element", f"$.{RATE_VALUE}"))
        .drop("element")
    )


def series_points(payloads: DataFrame) -> DataFrame:
    """Explode each response body into ``(readable, point_no, epoch_ms, series_value)`` rows.

    As in :func:`rate_points`, a response without points keeps one row with a null ``epoch_ms``.
    """
    return (
        _explode_points(payloads, parse_series_payload())
        .withColumn("epoch_ms", integer_at("element", "$[0]"))
        .withColumn("series_value", number_at("element", "$[1]"))
        .drop("element")
    )
