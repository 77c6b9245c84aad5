"""Jobs that publish the minute and hour market tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.market import (
    Spine,
    hour_market,
    minute_indicators,
    minute_market,
    recent_hour_market,
)
from tickloom.operators.prices import MissingRate, trade_usd_legs, usd_legs
from tickloom.operators.rates import forward_filled_rates, mean_rates
from tickloom.operators.trades import NEWEST_TRADES
from tickloom.sinks.csv import write_result
from tickloom.sinks.log import quarantine_rows
from tickloom.sources.datasets import Datasets
from tickloom.sources.ticks import aggregate_tick_lines
from tickloom.sources.warehouse import Warehouse
from tickloom.workspace import materialize

MINUTE_RESULT_FILES = 20
HOUR_RESULT_FILES = 4
PREVIEW_ROWS = 20


class BadLinesError(ValueError):
    """Raised when malformed trade lines are found in strict mode."""


def run_minute_market(
    spark: SparkSession,
    datasets: Datasets,
    output_dir: str,
    quarantine_dir: str | None = None,
    *,
    strict: bool = False,
    spine: Spine = "dominance",
    carry_rates: bool = False,
    missing_rate: MissingRate = "zero",
    mode: str = "append",
) -> None:
    """Build the minute market table from trade files and write it to ``output_dir`` as CSV.

    Malformed trade lines are written to ``quarantine_dir`` (default: ``<output_dir>-quarantine``).
    With ``strict``, a malformed line in any input fails the run instead, and no output is written.
    With ``carry_rates``, missing rates are forward-filled from the latest minute that has one.
    """
    lines, quotes, dominance, market_cap = datasets.read(spark, strict)
    totals, rejected = aggregate_tick_lines(lines)
    if not strict:
        default_dir = output_dir.rstrip("/") + "-quarantine"
        quarantine_rows(
            rejected, quarantine_dir or default_dir, "trade lines are bad", mode
        )
    elif example := rejected.first():
        raise BadLinesError(
            f"{rejected.count()} bad trade lines, such as {example.line_text!r} "
            f"in {example.file_name} ({example.reason})"
        )
    legs = usd_legs(
        totals,
        forward_filled_rates(quotes, totals) if carry_rates else mean_rates(quotes),
    )
    indicators = minute_indicators(dominance, market_cap)
    market_df = minute_market(legs, indicators, spine=spine, missing_rate=missing_rate)
    write_result(market_df, output_dir, MINUTE_RESULT_FILES, mode)


def run_minute_market_history(
    spark: SparkSession, warehouse: Warehouse, output_dir: str, mode: str = "append"
) -> None:
    """Like :func:`run_minute_market`, but read typed tables to avoid decompression and parsing."""
    trades, quotes, dominance, market_cap = warehouse.read(spark)
    market_df = minute_market(
        trade_usd_legs(trades, quotes), minute_indicators(dominance, market_cap)
    )
    write_result(market_df, output_dir, MINUTE_RESULT_FILES, mode)


def run_recent_hour_market(
    spark: SparkSession,
    warehouse: Warehouse,
    limit: int = NEWEST_TRADES,
    *,
    store: bool = False,
) -> DataFrame:
    """Build the hour market table from each currency's latest trades and show a preview.

    Set ``store`` to materialize the table and avoid recomputing it when the result is reused.
    """
    market_df = recent_hour_market(*warehouse.read(spark), limit)
    if store:
        market_df = materialize(market_df)
    market_df.orderBy("hour_start", "price").show(PREVIEW_ROWS, truncate=False)
    return market_df


def run_hour_market_history(
    spark: SparkSession, warehouse: Warehouse, output_dir: str, mode: str = "append"
) -> DataFrame:
    """Build the hour market table from all trades and write it to ``output_dir`` as CSV."""
    market_df = materialize(hour_market(*warehouse.read(spark)))
    write_result(market_df, output_dir, HOUR_RESULT_FILES, mode)
    return market_df
