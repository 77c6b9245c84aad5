"""Market tables that join the blended price with the coin's dominance and the total market cap.

``dominance`` has the schema ``(ts, pct)`` and ``market_cap`` has the schema ``(ts, cap)``.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, lower, unix_seconds

from tickloom.functions.numbers import is_finite
from tickloom.functions.time import HOUR, MINUTE, MINUTES_PER_DAY, minute_label
from tickloom.operators.ordered import forward_fill
from tickloom.operators.prices import MissingRate, blend, blended_price, trade_usd_legs
from tickloom.operators.quote_choices import price_per_quote
from tickloom.operators.rates import finite_quotes, pair_of, filter_plausible_times
from tickloom.operators.trades import NEWEST_TRADES, bucket_totals, latest_trades
from tickloom.workspace import materialize

Spine = Literal["dominance", "price"]


def valid_points(series: DataFrame, measure: str) -> DataFrame:
    """Filter a series to points with a non-null timestamp and a finite value."""
    return series.filter(col("ts").isNotNull() & is_finite(measure)).select(
        "ts", measure
    )


def _union_series(dominance: DataFrame, market_cap: DataFrame) -> DataFrame:
    """Union the valid points of both series so they can be aggregated in one shuffle.

    Returns ``(ts, pct, cap)``, with exactly one of ``pct`` and ``cap`` set in each row.
    """
    return valid_points(dominance, "pct").unionByName(
        valid_points(market_cap, "cap"), allowMissingColumns=True
    )


def minute_indicators(dominance: DataFrame, market_cap: DataFrame) -> DataFrame:
    """Return ``(minute, dominance, cap)`` averages for every minute present in either series."""
    return (
        _union_series(dominance, market_cap)
        .groupBy(MINUTE.of("ts"))
        .agg(avg("pct").alias("dominance"), avg("cap").alias("cap"))
    )


def paired_hour_indicators(dominance: DataFrame, market_cap: DataFrame) -> DataFrame:
    """Return ``(hour, n_pairs, dominance, cap)``, averaged over all pairs with matching ``ts``.

    Instead of joining the series, each value is weighted by the other series' row count at that
    timestamp. The cost stays linear even if a timestamp appears a million times in both.
    """
    n_pairs = F.sum(col("n_pct") * col("n_cap"))
    return (
        _union_series(dominance, market_cap)
        .groupBy("ts")
        .agg(
            count("pct").alias("n_pct"),
            F.sum("pct").alias("pct_sum"),
            count("cap").alias("n_cap"),
            F.sum("cap").alias("cap_sum"),
        )
        .filter((col("n_pct") > 0) & (col("n_cap") > 0))
        .groupBy(HOUR.of("ts"))
        .agg(
            n_pairs.alias("n_pairs"),
            (F.sum(col("pct_sum") * col("n_cap")) / n_pairs).alias("dominance"),
            (F.sum(col("cap_sum") * col("n_pct")) / n_pairs).alias("cap"),
        )
    )


def series_minute_means(
    quotes: DataFrame, dominance: DataFrame, market_cap: DataFrame
) -> DataFrame:
    """Return ``(dataset, minute, n_points, mean_value)`` for each rate pair and market series."""
    points = finite_quotes(filter_plausible_times(quotes)).select(
        lower(pair_of()).alias("dataset"),
        MINUTE.of_epoch("epoch_s"),
        col("ratio").alias("value"),
    )
    for dataset, series, measure in (
        ("dominance", dominance, "pct"),
        ("cap", market_cap, "cap"),
    ):
        points = points.union(
            valid_points(series, measure).select(lit(dataset), MINUTE.of("ts"), measure)
        )
    return points.groupBy("dataset", "minute").agg(
        count("*").alias("n_points"), avg("value").alias("mean_value")
    )


def minute_market(
    legs: DataFrame,
    indicators: DataFrame,
    *,
    spine: Spine = "dominance",
    missing_rate: MissingRate = "zero",
) -> DataFrame:
    """The minute market table, ``(minute_label, dominance, cap, price)``.

    ``spine`` says which minutes get a row: those with a dominance point or those with trades.
    """
    prices = blend(legs).select("minute", blended_price(missing_rate))
    if spine == "dominance":
        joined = indicators.filter(col("dominance").isNotNull()).join(
            prices, "minute", "left"
        )
    elif spine == "price":
        joined = prices.join(indicators, "minute", "left")
    else:
        raise ValueError(f"spine must be 'dominance' or 'price', not {spine!r}")
    return joined.select(minute_label(), "dominance", "cap", "price")


def dense_minute_market(legs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build a gap-filled minute market table that includes ``n_trades``.

    Every minute from the first to the last dominance point has a row, and missing values are
    forward-filled.
    """
    measures = ("dominance", "cap", "price")
    prices = blend(legs).select("minute", "n_trades", blended_price())
    joined = materialize(indicators.join(prices, "minute", "full"))
    first, last = (
        joined.filter(col("dominance").isNotNull())
        .agg(F.min("minute"), F.max("minute"))
        .first()
    )
    if first is None:
        first, last = 0, -1
    dense = joined.join(
        joined.sparkSession.range(first, last + 1).toDF("minute"), "minute", "full"
    )
    return (
        forward_fill(dense, [], "minute", measures, MINUTES_PER_DAY)
        .filter(col("minute").between(first, last))
        .select(
            minute_label(),
            *(col(f"last_{name}").alias(name) for name in measures),
            coalesce("n_trades", lit(0)).alias("n_trades"),
        )
    )


def hour_market(
    trades: DataFrame, quotes: DataFrame, dominance: DataFrame, market_cap: DataFrame
) -> DataFrame:
    """Build the hourly market table from all trades: one row per traded hour, at its mean rates."""
    return (
        blend(trade_usd_legs(trades, quotes, HOUR), HOUR)
        .join(paired_hour_indicators(dominance, market_cap), "hour", "left")
        .select(HOUR.start(), "n_trades", blended_price(), "dominance", "cap")
    )


def recent_hour_market(
    trades: DataFrame,
    quotes: DataFrame,
    dominance: DataFrame,
    market_cap: DataFrame,
    limit: int = NEWEST_TRADES,
) -> DataFrame:
    """Build the hourly market table from each currency's latest trades.

    Each hour has one row per combination of quotes.
    """
    totals = materialize(bucket_totals(latest_trades(trades, limit), HOUR))
    first, last = totals.agg(F.min("hour"), F.max("hour")).fillna(0).first()
    # Only a few hours are needed, so push the time range filter down to the other table scans.
    start = HOUR.start(lit(first))
    end = HOUR.start(lit(last + 1))
    in_range = (col("ts") >= start) & (col("ts") < end)
    quotes = quotes.filter(
        col("epoch_s").between(unix_seconds(start), unix_seconds(end) - 1)
    )
    indicators = paired_hour_indicators(
        dominance.filter(in_range), market_cap.filter(in_range)
    )
    return (
        price_per_quote(totals, quotes)
        .join(indicators, "hour", "left")
        .select(HOUR.start(), "price", "dominance", "cap")
    )
