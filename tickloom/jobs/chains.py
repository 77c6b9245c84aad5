"""Multi-stage pipelines in which each stage reads the persisted output of upstream stages."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.currencies import BASE_CURRENCY
from tickloom.functions.numbers import floor_div
from tickloom.functions.time import DAY, MINUTE, minute_label, timestamp_or_null
from tickloom.jobs.market import MINUTE_RESULT_FILES, run_minute_market_history
from tickloom.jobs.prepare import read_daily_quotes, read_flat_series, run_vendor_merge
from tickloom.models.base import predict
from tickloom.models.features import LABEL, build_examples, split
from tickloom.models.linear import fit_linear
from tickloom.operators.market import minute_indicators, minute_market
from tickloom.operators.prices import usd_legs
from tickloom.operators.rates import held_minute_quotes, mean_rates, quotes_during
from tickloom.sinks.csv import write_result
from tickloom.sinks.log import quarantine_rows
from tickloom.sinks.parquet import write_table
from tickloom.sources.downloads import SeriesKeys
from tickloom.sources.files import FILE_SUFFIX
from tickloom.sources.model_input import read_minute_market, read_model_rows
from tickloom.sources.tables import table_path
from tickloom.sources.ticks import read_tick_lines, aggregate_tick_lines
from tickloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawSources:
    """Locations of the four raw sources, each either files or a landed table."""

    vendor_exports: str
    trade_files: str
    rate_documents: str
    series_downloads: str
    series_keys: SeriesKeys = SeriesKeys()

    @classmethod
    def landed(cls, data_dir: str) -> Self:
        """Return sources that point to the landed tables in ``data_dir``."""
        tables = ("vendor_trades", "tick_lines", "fx_documents", "series_payloads")
        return cls(*(table_path(data_dir, table) for table in tables))


def run_raw_to_market(
    spark: SparkSession, sources: RawSources, folder: str, mode: str = "error"
) -> DataFrame:
    """Build and return the minute market table from the raw sources.

    Each stage writes to its own subfolder of ``folder``: the merged vendor trades,
    ``minute_rates``, ``series`` and ``market``. Rejected records are written under ``reports``.
    To rerun in the same folder, set ``mode`` to ``"overwrite"``.
    """
    reports = f"{folder}/reports"
    vendor_dataset = f"{folder}/vendor{BASE_CURRENCY}{FILE_SUFFIX}"
    run_vendor_merge(
        spark, sources.vendor_exports, vendor_dataset, f"{reports}/vendor", mode
    )

    daily_quotes = read_daily_quotes(
        spark, sources.rate_documents, f"{reports}/rate_documents"
    )
    quotes = write_table(
        held_minute_quotes(daily_quotes, DAY), f"{folder}/minute_rates", mode
    )

    points = read_flat_series(
        spark, sources.series_downloads, f"{reports}/series_fetches"
    )
    points = points.select(
        "data_key", floor_div("epoch_ms", 1000).alias("epoch_s"), "series_value"
    )
    series = write_table(points, f"{folder}/series", mode)

    lines = read_tick_lines(spark, sources.trade_files)
    totals, rejected = aggregate_tick_lines(
        lines.unionByName(read_tick_lines(spark, vendor_dataset))
    )
    quarantine_rows(rejected, f"{reports}/trade_lines", "trade lines are bad", mode)

    legs = usd_legs(totals, mean_rates(quotes_during(quotes, totals)))
    keys = sources.series_keys
    indicators = minute_indicators(
        _select_series(series, keys.dominance, "pct"),
        _select_series(series, keys.cap, "cap"),
    )
    market_folder = f"{folder}/market"
    write_result(
        minute_market(legs, indicators), market_folder, MINUTE_RESULT_FILES, mode
    )
    return read_minute_market(spark, market_folder)


def _select_series(series: DataFrame, data_key: str, value_col: str) -> DataFrame:
    return series.filter(col("data_key") == data_key).select(
        timestamp_or_null(col("epoch_s")).alias("ts"),
        col("series_value").alias(value_col),
    )


def run_trades_to_model(
    spark: SparkSession, warehouse: Warehouse, market_folder: str, mode: str = "error"
) -> DataFrame:
    """Write the minute market table to ``market_folder`` and fit the linear model on it.

    Returns ``(minute_label, price, predicted)`` for the held-out minutes.
    """
    run_minute_market_history(spark, warehouse, market_folder, mode)
    train, test = split(build_examples(read_model_rows(spark, market_folder)))
    return predict(fit_linear(train), test).select(
        minute_label(MINUTE.of_epoch("epoch_s")), LABEL, "predicted"
    )
