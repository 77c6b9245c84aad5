"""Data quality reports on the inputs, for review before a pipeline run or a new download."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    last,
    lit,
    lower,
    max_by,
    min_by,
    shiftright,
    unix_millis,
    when,
)

from tickloom.functions.json import allow_duplicate_keys
from tickloom.functions.numbers import floor_div, is_finite
from tickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    Grain,
    epoch_day_to_date,
    is_epoch_seconds,
    minute_label,
)
from tickloom.operators.market import valid_points
from tickloom.operators.ordered import find_gaps
from tickloom.operators.prices import factor_stats
from tickloom.operators.trades import filter_blendable, bucket_totals, positive
from tickloom.sources.datasets import DATASET_NAMES
from tickloom.sources.downloads import SeriesKeys, parse_series_payload
from tickloom.sources.files import repartition_if_needed
from tickloom.sources.ticks import file_currency, parse_lines, trade_file_lines

# Time range of the series downloads (epoch ms) and the window size of one request (ms).
DOWNLOAD_START_MS = 1367174820000
DOWNLOAD_END_MS = 1522954020000
DOWNLOAD_WINDOW_MS = 86400000

# The series are sampled about every five minutes; one missing point does not justify a refetch.
SERIES_GAP = Grain("quarter_hour", 900)

# Each merge stage groups runs by id after dropping this many low bits. That leaves 23 of 64 bits
# for the final stage, so no group exceeds 2**23 rows regardless of the id distribution.
_ID_BITS_PER_MERGE = (18, 23)


def validate_tick_files(lines: DataFrame) -> DataFrame:
    """Report each file's line count, invalid line count, first invalid line and backward time jumps.

    A multi-stage aggregation avoids sorting whole files. Each line starts as a run of length one,
    and adjacent runs are merged until one run per file remains.
    """
    is_invalid = col("reason").isNotNull()
    time = when(~is_invalid, col("time"))
    runs = parse_lines(lines).select(
        "file_name",
        col("line_id").alias("run"),
        lit(1).alias("n_lines"),
        is_invalid.cast("int").alias("n_bad"),
        when(is_invalid, 1).alias("first_bad_line"),
        lit(0).alias("n_backward"),
        time.alias("first_time"),
        time.alias("last_time"),
    )
    for bits in _ID_BITS_PER_MERGE:
        runs = _merge_runs(runs, shiftright("run", bits))
    return _merge_runs(runs, lit(0)).select(
        "file_name",
        file_currency(),
        "n_lines",
        "n_bad",
        "first_bad_line",
        "n_backward",
        (file_currency().isNotNull() & (col("n_bad") == 0)).alias("passed"),
    )


def _merge_runs(runs: DataFrame, merged_run_id: Column) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file_name", "merged")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_with_time = when(col("first_time").isNotNull(), col("run"))
    is_out_of_order = col("first_time") < col("time_before")
    return (
        runs.withColumn("merged", merged_run_id)
        .withColumns(
            {
                "lines_before": coalesce(
                    F.sum("n_lines").over(preceding_window), lit(0)
                ),
                "time_before": last("last_time", ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
        .groupBy("file_name", "merged")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bad").alias("n_bad"),
            F.min(col("lines_before") + col("first_bad_line")).alias("first_bad_line"),
            (F.sum("n_backward") + count_if(is_out_of_order)).alias("n_backward"),
            min_by("first_time", run_with_time).alias("first_time"),
            max_by("last_time", run_with_time).alias("last_time"),
        )
        .withColumnRenamed("merged", "run")
    )


def summarize_datasets(
    lines: DataFrame, quotes: DataFrame, dominance: DataFrame, market_cap: DataFrame
) -> DataFrame:
    """Report total rows, valid rows and minute coverage per dataset, including empty datasets."""

    def select_minutes(
        source: DataFrame, dataset: Column, is_valid: Column, minute: Column
    ) -> DataFrame:
        return source.select(
            dataset.alias("dataset"), when(is_valid, minute).alias("minute")
        )

    ticks = parse_lines(trade_file_lines(lines))
    is_valid_quote = is_epoch_seconds(col("epoch_s")) & is_finite("ratio")
    dataset_minutes = (
        select_minutes(
            ticks, lower("currency"), col("reason").isNull(), MINUTE.of_epoch("epoch_s")
        )
        .union(
            select_minutes(
                quotes, lower("pair"), is_valid_quote, MINUTE.of_epoch("epoch_s")
            )
        )
        .union(
            select_minutes(
                dominance, lit("dominance"), is_finite("pct"), MINUTE.of("ts")
            )
        )
        .union(
            select_minutes(market_cap, lit("cap"), is_finite("cap"), MINUTE.of("ts"))
        )
    )
    all_datasets = lines.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DATASET_NAMES))).alias("dataset"), lit(0).alias("n")
    )
    return (
        dataset_minutes.groupBy("dataset", "minute")
        .agg(count("*").alias("n"))
        .unionByName(all_datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("minute").isNotNull(), col("n")).otherwise(0)).alias(
                "n_usable"
            ),
            count("minute").alias("n_minutes"),
            minute_label(F.min("minute")).alias("first_minute"),
            minute_label(F.max("minute")).alias("last_minute"),
        )
    )


def download_coverage(
    payloads: DataFrame,
    start_ms: int = DOWNLOAD_START_MS,
    end_ms: int = DOWNLOAD_END_MS,
    window_ms: int = DOWNLOAD_WINDOW_MS,
    series_keys: SeriesKeys = SeriesKeys(),
) -> DataFrame:
    """Split a time range into request windows and report download status per series and window.

    ``coverage`` is ``covered``, ``empty`` (a response with no data points), ``failed`` or
    ``unrequested``.
    """
    allow_duplicate_keys(payloads.sparkSession)
    join_keys = ["data_key", "window_start_ms"]
    windows = payloads.sparkSession.range(start_ms, end_ms, window_ms).select(
        explode(lit(list(series_keys))).alias("data_key"),
        col("id").alias("window_start_ms"),
        (col("id") + window_ms).alias("window_end_ms"),
    )
    fetch_stats = (
        repartition_if_needed(payloads)
        .select(*join_keys, array_size(parse_series_payload()).alias("n_points"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_fetches"),
            count("n_points").alias("n_succeeded"),
            F.max("n_points").alias("most_points"),
        )
    )
    coverage = (
        when(col("most_points") > 0, "covered")
        .when(col("n_succeeded") > 0, "empty")
        .when(col("n_fetches") > 0, "failed")
        .otherwise("unrequested")
    )
    return (
        windows.join(fetch_stats, join_keys, "left")
        .fillna(0, ["n_fetches", "n_succeeded"])
        .select(
            *windows.columns, "n_fetches", "n_succeeded", coverage.alias("coverage")
        )
    )


def series_gaps(
    dominance: DataFrame, market_cap: DataFrame, gap_threshold: Grain = SERIES_GAP
) -> DataFrame:
    """Find gaps between valid points in each series and the request windows they span."""

    def get_window_start(ts: str) -> Column:
        window_index = floor_div(
            unix_millis(ts) - DOWNLOAD_START_MS, DOWNLOAD_WINDOW_MS
        )
        return window_index * DOWNLOAD_WINDOW_MS + DOWNLOAD_START_MS

    dominance_points = valid_points(dominance, "pct").select(
        lit("dominance").alias("dataset"), "ts"
    )
    cap_points = valid_points(market_cap, "cap").select(
        lit("cap").alias("dataset"), "ts"
    )
    return find_gaps(
        dominance_points.union(cap_points), "dataset", gap_threshold
    ).withColumns(
        {
            "first_window_ms": get_window_start("gap_start"),
            "last_window_ms": get_window_start("gap_end"),
        }
    )


def source_differences(sources: Mapping[str, DataFrame], standard: str) -> DataFrame:
    """Report trade counts and prices relative to a reference, per source, currency and day.

    A factor is a source's hourly mean price divided by that of the reference source, ``standard``.
    Hours missing from the reference count towards ``n_hours`` but not ``n_compared``.
    """
    totals = (
        bucket_totals(positive(filter_blendable(trades)), HOUR).withColumn(
            "source", lit(name)
        )
        for name, trades in sources.items()
    )
    price = col("price_sum") / col("n_trades")
    hour_window = Window.partitionBy("currency", "hour")
    reference_price = F.max(when(col("source") == standard, price)).over(hour_window)
    return (
        reduce(DataFrame.unionByName, totals)
        .withColumn("factor", price / reference_price)
        .groupBy(
            "source",
            "currency",
            epoch_day_to_date(DAY.of_bucket(HOUR)).alias("trade_date"),
        )
        .agg(
            F.sum("n_trades").alias("n_trades"),
            count("*").alias("n_hours"),
            count("factor").alias("n_compared"),
            *factor_stats(),
        )
    )
