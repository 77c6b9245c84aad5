"""Per-venue trade analytics: prices, market share and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    log,
    rank,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    Grain,
    epoch_day_to_date,
    minute_label,
)
from tickloom.operators.ordered import find_gaps
from tickloom.operators.prices import factor_stats, positive_usd_sums
from tickloom.operators.trades import (
    filter_blendable,
    closing_price,
    opening_price,
    positive,
    filter_priced,
    total_volume,
)
from tickloom.workspace import materialize

LAG_MINUTES = (0, 5, 10, 15)
# Consecutive closes that differ by more than this factor are treated as bad data.
MAX_MOVE_FACTOR = 2

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def candles(trades: DataFrame, grain: Grain = HOUR) -> DataFrame:
    """Compute OHLCV candles and trade counts per venue, currency and time bucket."""
    return (
        positive(trades)
        .groupBy("venue", "currency", grain.start(grain.of("ts")))
        .agg(
            opening_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            closing_price().alias("close_price"),
            count("*").alias("n_trades"),
            total_volume(),
        )
    )


def _closes(trades: DataFrame, grain: Grain) -> DataFrame:
    return (
        positive(trades)
        .groupBy(grain.of("ts"), "venue", "currency")
        .agg(closing_price().alias("close"))
    )


def price_spreads(trades: DataFrame) -> DataFrame:
    """Return the venues with the lowest and highest close, and the spread, per currency and minute.

    Minutes with a single venue are excluded. Ties are broken by ascending venue name.
    """
    close = col("close")
    return (
        _closes(trades, MINUTE)
        .groupBy("minute", "currency")
        .agg(
            count("*").alias("n_venues"),
            F.min(struct(close, "venue"))["venue"].alias("low_venue"),
            F.min(close).alias("low_price"),
            F.min(struct(-close, "venue"))["venue"].alias("high_venue"),
            F.max(close).alias("high_price"),
        )
        .filter(col("n_venues") > 1)
        .select(
            "currency",
            minute_label(),
            "n_venues",
            "low_venue",
            "low_price",
            "high_venue",
            "high_price",
            (col("high_price") - col("low_price")).alias("spread"),
        )
    )


def daily_risk(trades: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per venue, currency and day.

    Both metrics are based on five-minute closes.
    """
    close = col("close")
    intraday_window = Window.partitionBy("venue", "currency", "day").orderBy(
        FIVE_MINUTES.name
    )
    return (
        _closes(trades, FIVE_MINUTES)
        .withColumn("day", DAY.of_bucket(FIVE_MINUTES))
        .withColumn("log_return", log(close / F.lag(close).over(intraday_window)))
        .withColumn("drawdown", 1 - close / F.max(close).over(intraday_window))
        .groupBy("venue", "currency", "day")
        .agg(
            count("*").alias("n_closes"),
            sqrt(F.sum(col("log_return") ** 2)).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("n_closes") > 1)
        .withColumn("day", epoch_day_to_date())
        .withColumnRenamed("day", "trade_date")
    )


def lead_lag(trades: DataFrame, lag_minutes: Sequence[int] = LAG_MINUTES) -> DataFrame:
    """Compute the cross-correlation of five-minute returns for each venue pair and lag.

    Trades are aggregated to closes before the self-join on currency and slot. The joined rows are
    partially aggregated map-side, so they are never shuffled.
    """
    returns = materialize(_returns(trades))
    lag = col("lag_minutes")
    slot = col("slot")
    x = col("x")
    y = col("y")
    leader_returns = (
        returns.toDF("currency", "slot", "leader", "x")
        .withColumn("lag_minutes", explode(lit(list(lag_minutes))))
        .withColumn(
            "slot", slot + floor_div(lag * MINUTE.seconds, FIVE_MINUTES.seconds)
        )
    )
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    pair = struct("leader", "follower")
    swapped_pair = struct(
        col("follower").alias("leader"), col("leader").alias("follower")
    )
    return (
        leader_returns.join(
            returns.toDF("currency", "slot", "follower", "y"), ["currency", "slot"]
        )
        # Correlation is symmetric at lag 0, so compute each pair once and emit both orderings.
        .filter("leader < follower OR (leader > follower AND lag_minutes != 0)")
        .groupBy("currency", "leader", "follower", lag)
        .agg(
            count("*").alias("n_matches"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .select(
            "currency",
            inline(when(lag == 0, array(pair, swapped_pair)).otherwise(array(pair))),
            lag,
            "n_matches",
            "correlation",
        )
    )


def _returns(trades: DataFrame) -> DataFrame:
    """Return ``(currency, slot, venue, log_return)`` for closes in consecutive slots."""
    slot_window = Window.partitionBy("venue", "currency").orderBy("slot")
    close = col("close")
    prev_close = col("before")
    is_consecutive = F.lag("slot").over(slot_window) == col("slot") - 1
    return (
        _closes(trades, FIVE_MINUTES)
        .withColumn("before", when(is_consecutive, F.lag(close).over(slot_window)))
        .filter(
            (close <= MAX_MOVE_FACTOR * prev_close)
            & (prev_close <= MAX_MOVE_FACTOR * close)
        )
        .select(
            "currency", "slot", "venue", log(close / prev_close).alias("log_return")
        )
    )


def daily_shares(trades: DataFrame) -> DataFrame:
    """Compute each venue's daily share of blendable trades and volume, and rank by trade count."""
    day_window = Window.partitionBy("trade_date")
    return (
        filter_blendable(trades)
        .groupBy(epoch_day_to_date(DAY.of("ts")).alias("trade_date"), "venue")
        .agg(count("*").alias("n_trades"), total_volume())
        .withColumns(
            {
                "trade_share": col("n_trades") / F.sum("n_trades").over(day_window),
                "volume_share": try_divide("volume", F.sum("volume").over(day_window)),
                "venue_rank": rank().over(day_window.orderBy(desc("n_trades"))),
            }
        )
    )


def price_influence(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarise each venue's daily influence on the USD price, over minutes with multiple venues.

    The influence factor is the minute's USD price divided by the price excluding that venue.
    """
    minute_window = Window.partitionBy("minute")
    usd_sum, n_trades = (
        F.sum(name).over(minute_window) for name in ("usd_sum", "n_trades")
    )
    leave_one_out_price = try_divide(
        usd_sum - col("usd_sum"), n_trades - col("n_trades")
    )
    return (
        positive_usd_sums(trades, quotes, ["venue"])
        .withColumn("factor", try_divide(usd_sum / n_trades, leave_one_out_price))
        .filter(col("factor").isNotNull())
        .groupBy(epoch_day_to_date(DAY.of_bucket(MINUTE)).alias("trade_date"), "venue")
        .agg(count("*").alias("n_minutes"), *factor_stats())
    )


def find_outages(trades: DataFrame, gap_threshold: Grain = HOUR) -> DataFrame:
    """Find gaps between a venue's consecutive trades that exceed ``gap_threshold``."""
    return find_gaps(trades, "venue", gap_threshold)


def active_minutes(trades: DataFrame) -> DataFrame:
    """Count trades and estimate the distinct traded minutes per venue and currency."""
    sketch = hll_sketch_agg(MINUTE.of("ts"), _SKETCH_BITS)
    return (
        filter_priced(trades)
        .groupBy("venue", "currency")
        .agg(
            count("*").alias("n_trades"),
            hll_sketch_estimate(sketch).alias("active_minutes"),
        )
    )
