"""Metrics on late-arriving trades and how long published minute prices keep being revised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_arrays,
    try_divide,
    unix_date,
    unix_micros,
)

from tickloom.functions.time import DAY, MINUTE
from tickloom.operators.prices import factor_stats, positive_usd_sums

WAIT_SECONDS = (1, 10, 60, 600, 3_600, 14_400)


def load_revisions(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarize minute price revisions by ``days_late``, the days from trade date to load date.

    A load either adds the first trades of a minute or revises its price by some factor.
    """
    days_late = unix_date("loaded_on") - DAY.of("ts")
    loads = positive_usd_sums(
        trades.withColumn("days_late", days_late), quotes, ["days_late"]
    )
    load_window = Window.partitionBy("minute").orderBy("days_late")
    running_price = F.sum("usd_sum").over(load_window) / F.sum("n_trades").over(
        load_window
    )
    return (
        loads.withColumn("price", running_price)
        .withColumn("factor", try_divide("price", lag("price").over(load_window)))
        .groupBy("days_late")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            count_if(col("factor").isNull()).alias("n_new_minutes"),
            count("factor").alias("n_revised_minutes"),
            *factor_stats(),
        )
    )


def watermark_coverage(
    trades: DataFrame, delays: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """Compute the share of on-time feed trades and complete minutes for each watermark delay.

    A trade is on time if ``received_at`` is between 0 and ``wait_seconds`` after its ``ts``.
    """
    latency_micros = unix_micros("received_at") - unix_micros("ts")
    on_time_counts = (
        count_if(latency_micros.between(0, delay * 1_000_000)) for delay in delays
    )
    is_complete = col("n_in_time") == col("n_trades")
    return (
        trades.groupBy("currency", MINUTE.of("ts"))
        .agg(
            count("*").alias("n_trades"),
            map_from_arrays(lit(list(delays)), array(*on_time_counts)).alias("in_time"),
        )
        .select("n_trades", explode("in_time").alias("wait_seconds", "n_in_time"))
        .groupBy("wait_seconds")
        .agg(
            F.sum("n_in_time").alias("n_in_time"),
            (F.sum("n_in_time") / F.sum("n_trades")).alias("trade_share"),
            count_if(is_complete).alias("n_complete_minutes"),
            (count_if(is_complete) / count("*")).alias("minute_share"),
        )
    )
