"""Jobs that transform raw source data into inputs for the market jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import DAY, HOUR, MINUTE
from tickloom.operators.rates import filter_plausible_times, upsample
from tickloom.sinks.csv import write_dataset, write_upsampled_quotes
from tickloom.sinks.log import log_rows, quarantine_rows
from tickloom.sinks.parquet import write_table
from tickloom.sources.downloads import (
    rate_points,
    read_rate_documents,
    read_series_payloads,
    series_points,
)
from tickloom.sources.files import repartition_if_needed
from tickloom.sources.repair import repair_lines
from tickloom.sources.series_files import read_hourly_rates
from tickloom.sources.ticks import (
    get_rejected_lines,
    read_tick_lines,
    split_ticks_and_rejects,
)
from tickloom.sources.vendor import (
    convert_exports,
    read_vendor_exports,
    deduplicate_across_exports,
)
from tickloom.workspace import materialize, materialize_and_split


def run_quarantine(
    spark: SparkSession, input_path: str, quarantine_dir: str, mode: str = "error"
) -> DataFrame:
    """Write invalid trade lines and their rejection reasons to a table, and return it."""
    return write_table(
        get_rejected_lines(read_tick_lines(spark, input_path)), quarantine_dir, mode
    )


def run_tick_load(
    spark: SparkSession,
    input_path: str,
    table_dir: str,
    quarantine_dir: str,
    mode: str = "error",
) -> DataFrame:
    """Load valid trade lines into a typed table and return it. Invalid lines are quarantined."""
    ticks, rejected = split_ticks_and_rejects(read_tick_lines(spark, input_path))
    quarantine_rows(rejected, quarantine_dir, "trade lines are bad", mode)
    return write_table(ticks, table_dir, mode)


def run_line_repair(
    quarantined: DataFrame, output_dir: str, mode: str = "error"
) -> DataFrame:
    """Recover trades from quarantined lines, write them as trade datasets, and return them.

    The output is partitioned by source file name, so ``output_dir`` can be loaded or watched like
    any other directory of trade files.
    """
    repaired = materialize(repair_lines(quarantined))
    lines = repaired.select("file_name", "tick_line").hint("rebalance", "file_name")
    lines.write.partitionBy("file_name").mode(mode).text(output_dir, compression="gzip")
    return repaired


def run_vendor_merge(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report_dir: str,
    mode: str = "append",
    *,
    drop_overlaps: bool = False,
) -> DataFrame:
    """Write a venue's exports to ``output_path`` as trade lines, and return the converted records.

    Name the output like a trade file (``<venue>USD.csv.gz``) for the minute market job to pick it
    up. Rejected records (``quarantine``) and per-file counts of valid and rejected rows
    (``file_counts``) are written to ``report_dir``. With ``drop_overlaps``, trades are
    deduplicated across exports.
    """
    records = convert_exports(read_vendor_exports(spark, input_path)).drop("epoch_ms")
    raw_fields = ["time_text", "price_text", "amount_text"]
    valid, rejected = materialize_and_split(
        records, col("reason").isNull(), kept_if_bad=raw_fields
    )
    file_counts = (
        valid.union(rejected)
        .groupBy("file_no")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("reason").isNull()).alias("n_good"),
            count("reason").alias("n_rejected"),
        )
    )
    valid = valid.select("record_id", "file_no", "tick_line")
    rejected = rejected.drop("tick_line")
    if drop_overlaps:
        valid = materialize(deduplicate_across_exports(valid))
    quarantine_rows(rejected, f"{report_dir}/quarantine", "export rows are bad", mode)
    file_counts.write.csv(f"{report_dir}/file_counts", mode=mode, header=True)
    valid.select("tick_line").write.mode(mode).text(output_path, compression="gzip")
    return valid


def read_daily_quotes(
    spark: SparkSession, input_path: str, report_dir: str
) -> DataFrame:
    """Parse rate documents into ``(document_id, point_no, epoch_s, pair, ratio)`` rows.

    Points without a timestamp are dropped. Malformed documents are logged to ``report_dir``.
    """
    points = materialize(rate_points(read_rate_documents(spark, input_path)))
    malformed = points.filter(~col("readable")).select(
        "document_id", "pair", "fetched_at"
    )
    log_rows(malformed, report_dir, "rate documents cannot be read")
    return points.filter(col("epoch_ms").isNotNull()).select(
        "document_id",
        "point_no",
        floor_div("epoch_ms", 1000).alias("epoch_s"),
        "pair",
        "ratio",
    )


def run_daily_rates_to_hourly(
    spark: SparkSession, input_path: str, output_dir: str, report_dir: str
) -> DataFrame:
    """Upsample daily rates to hourly, overwriting the CSV dataset of each pair in the input.

    The files include the header that :func:`run_hourly_rates_to_minutes` expects.
    """
    hourly = upsample(read_daily_quotes(spark, input_path, report_dir), DAY, HOUR)
    output_df = hourly.select("pair", col("epoch_s").alias("timestamp"), "ratio")
    write_dataset(output_df, output_dir, "overwrite", per="pair", header=True)
    return hourly


def run_hourly_rates_to_minutes(
    spark: SparkSession, input_path: str, output_dir: str, mode: str = "append"
) -> DataFrame:
    """Upsample hourly rates to minutes and write them to one headerless CSV dataset per pair."""
    hourly = repartition_if_needed(
        filter_plausible_times(read_hourly_rates(spark, input_path))
    )
    write_upsampled_quotes(hourly, HOUR, MINUTE, output_dir, mode)
    return upsample(hourly, HOUR, MINUTE)


def read_flat_series(
    spark: SparkSession, input_path: str, report_dir: str
) -> DataFrame:
    """Parse downloads into ``(fetch_id, point_no, data_key, epoch_ms, series_value)`` rows.

    Points without a timestamp are dropped. The time window of each failed fetch is logged to
    ``report_dir`` so that it can be retried.
    """
    parsed = materialize(series_points(read_series_payloads(spark, input_path)))
    failed = parsed.filter(~col("readable")).select(
        "fetch_id", "data_key", "window_start_ms", "http_status"
    )
    log_rows(failed, report_dir, "series fetches failed")
    return parsed.filter(col("epoch_ms").isNotNull()).select(
        "fetch_id", "point_no", "data_key", "epoch_ms", "series_value"
    )


def run_series_flatten(
    spark: SparkSession, input_path: str, output_dir: str, report_dir: str
) -> DataFrame:
    """Flatten downloads and overwrite each data key's ``(epoch_ms, series_value)`` CSV dataset."""
    points = read_flat_series(spark, input_path, report_dir)
    output_df = points.select("data_key", "epoch_ms", "series_value")
    write_dataset(output_df, output_dir, "overwrite", per="data_key")
    return points
