"""Spark session setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tickloom.functions.json import ALLOW_DUPLICATE_KEYS_CONF

SETTINGS = {
    # Results don't depend on the session time zone; UTC only aligns displayed times with labels.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has row-group statistics, enabling predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
