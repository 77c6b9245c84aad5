"""Readers for time series CSV files (epoch time, then measures): rates, dominance, market cap."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField, StructType

from tickloom.functions.time import EPOCH_SECONDS_LIMIT, timestamp_or_null
from tickloom.sources.files import extract_currency_pair, read_csv_by_header
from tickloom.sources.tables import is_landed_table, read_landed_table

log = logging.getLogger(__name__)

UNITS_PER_SECOND = {"s": 1, "ms": 1000}


class TimeUnitError(ValueError):
    """Raised when a series file's timestamps are out of range for the given epoch unit."""


def series_schema(
    measures: Sequence[str], measure_type: DataType = FloatType()
) -> StructType:
    """Build the row schema: a possibly fractional ``time``, then one float column per measure."""
    fields = [StructField(name, measure_type) for name in measures]
    return StructType([StructField("time", DoubleType()), *fields])


def _read_headerless_csv(
    spark: SparkSession, location: str, measure: str, strict: bool
) -> DataFrame:
    schema = series_schema([measure], DoubleType())
    return spark.read.csv(location, schema, mode="FAILFAST" if strict else "PERMISSIVE")


def read_series(
    spark: SparkSession,
    location: str,
    measure: str,
    *,
    epoch_unit: str = "s",
    strict: bool = False,
) -> DataFrame:
    """Read ``(ts, <measure>)`` from a landed table or from headerless ``time,value`` lines.

    Non-numeric fields and out-of-range timestamps (centuries from the epoch) are read as null, or
    fail the job if ``strict`` is set. If most timestamps are out of range, ``epoch_unit`` must be
    wrong, and the job fails regardless of ``strict``.
    """
    if is_landed_table(location):
        return spark.read.schema(f"ts timestamp, {measure} double").parquet(location)
    raw_df = _read_headerless_csv(spark, location, measure, strict)
    seconds = col("time") / UNITS_PER_SECOND[epoch_unit]
    in_range = F.abs(seconds) < EPOCH_SECONDS_LIMIT
    n_in_range, n_out_of_range = raw_df.agg(
        count_if(in_range), count_if(~in_range)
    ).first()
    if n_out_of_range:
        message = (
            f"{n_out_of_range} times in {location} cannot be in the unit {epoch_unit!r}; "
            "files from flatten-series need --series-unit ms"
        )
        if strict or n_out_of_range > n_in_range:
            raise TimeUnitError(message)
        log.warning("%s. Those lines are left out.", message)
    return raw_df.select(
        when(in_range, timestamp_seconds(seconds)).alias("ts"), measure
    )


def _normalize_rates(df: DataFrame, pair: Column, time_col: str) -> DataFrame:
    return df.select(
        pair.alias("pair"),
        unix_seconds(timestamp_or_null(col(time_col).try_cast("double"))).alias(
            "epoch_s"
        ),
        col("ratio").try_cast("double"),
    )


def read_minute_rates(
    spark: SparkSession, locations: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Read ``(pair, epoch_s, ratio)`` from each pair's headerless CSV files or landed table."""
    rate_dfs = []
    for location in dict.fromkeys(locations.values()):
        pairs = [pair for pair in locations if locations[pair] == location]
        if is_landed_table(location):
            landed_df = read_landed_table(spark, location, "fx_minutes")
            rate_dfs.append(landed_df.filter(col("pair").isin(pairs)))
        else:
            raw_df = _read_headerless_csv(spark, location, "ratio", strict)
            rate_dfs += [_normalize_rates(raw_df, lit(pair), "time") for pair in pairs]
    return reduce(DataFrame.unionByName, rate_dfs)


def read_hourly_rates(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(pair, epoch_s, ratio)`` from a landed table or from files such as ``JPYUSD.csv``.

    The files have a header with the columns ``timestamp`` (epoch seconds) and ``ratio``.
    """
    if is_landed_table(location):
        return read_landed_table(spark, location, "fx_hourly")
    raw_df = read_csv_by_header(spark, location, ["timestamp", "ratio"])
    return _normalize_rates(
        raw_df, extract_currency_pair(col("file_name")), "timestamp"
    )
