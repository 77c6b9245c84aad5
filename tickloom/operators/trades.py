"""Trade filters and aggregations by time bucket."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from tickloom.currencies import CURRENCIES
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    Grain,
    hour_label,
    minute_label,
)
from tickloom.operators.ordered import top_n_per_key

# Number of latest trades per currency used to build the hourly market table.
NEWEST_TRADES = 10_000
# Above this many candidate trades, another counting pass is cheaper than sorting them all.
MANY_CANDIDATES = 200_000
# Deduplication keeps the record that sorts highest by these columns.
LAST_LOADED = ("loaded_on", "ts", "price", "amount", "venue", "currency")


def filter_priced(trades: DataFrame) -> DataFrame:
    """Keep trades in any currency that have a timestamp and a finite price."""
    return trades.filter(col("ts").isNotNull() & is_finite("price"))


def filter_blendable(
    trades: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Keep priced trades in the blended currencies, including zero and negative prices."""
    return filter_priced(trades).filter(col("currency").isin(*currencies))


def positive(trades: DataFrame) -> DataFrame:
    """Keep priced trades in any currency with a positive price, as ratios and returns require."""
    return filter_priced(trades).filter(col("price") > 0)


def trade_size() -> Column:
    """Return the absolute trade amount in coins, or null if the amount is not finite."""
    return finite_or_null(F.abs("amount"))


def total_volume() -> Column:
    """Return an aggregate for the sum of non-null trade sizes, defaulting to 0."""
    return coalesce(F.sum(trade_size()), lit(0.0)).alias("volume")


def _trade_sort_key() -> Column:
    return struct("ts", "trade_id", "price")


def opening_price() -> Column:
    """Return an aggregate for the first trade's price, ordered by timestamp, id and price."""
    return F.min(_trade_sort_key())["price"]


def closing_price() -> Column:
    """Return an aggregate for the last trade's price, ordered by timestamp, id and price."""
    return F.max(_trade_sort_key())["price"]


def bucket_totals(
    trades: DataFrame, grain: Grain = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trades into ``(currency, <grain>, <by>, n_trades, price_sum)``.

    This is the only step in building the price tables that processes individual trades. Map-side
    partial aggregation means that even a high-volume minute shuffles only one row per task.
    """
    return trades.groupBy("currency", grain.of("ts"), *by).agg(
        count("*").alias("n_trades"), F.sum("price").alias("price_sum")
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    measures = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def minute_and_hour_totals(trades: DataFrame) -> DataFrame:
    """Compute labelled minute and hour totals in one scan by rolling minutes up into hours."""
    is_hourly = col("minute").isNull()
    return (
        bucket_totals(filter_blendable(trades))
        .withColumn("hour", HOUR.of_bucket(MINUTE))
        .groupingSets(
            [["currency", "minute"], ["currency", "hour"]], "currency", "minute", "hour"
        )
        .agg(F.sum("n_trades").alias("n_trades"), F.sum("price_sum").alias("price_sum"))
        .select(
            when(is_hourly, HOUR.name).otherwise(MINUTE.name).alias("grain"),
            "currency",
            when(is_hourly, hour_label())
            .otherwise(minute_label())
            .alias("bucket_label"),
            "n_trades",
            "price_sum",
        )
    )


def latest_trades(trades: DataFrame, limit: int = NEWEST_TRADES) -> DataFrame:
    """Return the latest ``limit`` blendable trades per currency, numbered in ``row_no``.

    Ties are broken by id, price and venue, descending. Trade counts per hour, and per second for
    high-volume hours, give a time cutoff for each currency; only trades from that cutoff onwards
    are rescanned and sorted.
    """
    candidates = filter_blendable(trades).select(
        "currency", "trade_id", "venue", "ts", "price"
    )
    candidates, max_group_size = _prune_to_latest_buckets(candidates, limit, HOUR)
    if max_group_size > MANY_CANDIDATES:
        candidates, max_group_size = _prune_to_latest_buckets(candidates, limit, SECOND)
    sort_order = [desc(name) for name in ("ts", "trade_id", "price", "venue")]
    return top_n_per_key(
        candidates, ["currency"], sort_order, limit, group_size=max_group_size
    )


def _prune_to_latest_buckets(
    trades: DataFrame, limit: int, grain: Grain
) -> tuple[DataFrame, int]:
    """Keep only the buckets that contain each currency's latest ``limit`` trades.

    Returns the remaining trades and the largest remaining row count of any currency.
    """
    latest_first_window = Window.partitionBy("currency").orderBy(desc(grain.name))
    cutoffs = (
        trades.groupBy("currency", grain.of("ts"))
        .agg(count("*").alias("n"))
        .withColumn("n_newer", F.sum("n").over(latest_first_window) - col("n"))
        .filter(col("n_newer") < limit)
        .groupBy("currency")
        .agg(F.min(grain.name).alias("oldest"), F.sum("n").alias("n"))
        .take(len(CURRENCIES))
    )
    predicates = [
        (col("currency") == cutoff.currency)
        & (col("ts") >= grain.start(lit(cutoff.oldest)))
        for cutoff in cutoffs
    ]
    max_group_size = max((cutoff.n for cutoff in cutoffs), default=0)
    return trades.filter(reduce(operator.or_, predicates, lit(False))), max_group_size
