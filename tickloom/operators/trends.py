"""Price trends: moving averages, exponential smoothing and downsampling for charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.functions.numbers import floor_div, is_finite
from tickloom.functions.time import (
    MINUTE,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    minute_label,
)
from tickloom.operators.ordered import smooth_exponentially, rolling_sums
from tickloom.operators.trades import bucket_totals, positive

MOVING_WINDOWS = {"hour_mean": MINUTES_PER_HOUR, "day_mean": MINUTES_PER_DAY}


def _minute_prices(trades: DataFrame) -> DataFrame:
    totals = bucket_totals(positive(trades))
    return totals.withColumn("price", col("price_sum") / col("n_trades"))


def moving_averages(trades: DataFrame) -> DataFrame:
    """Compute the mean trade price of the trailing hour and day, per currency and traded minute."""
    minute_prices = _minute_prices(trades)
    sum_columns = {"window_trades": "n_trades", "window_sum": "price_sum"}
    for name, window_size in MOVING_WINDOWS.items():
        minute_prices = (
            rolling_sums(
                minute_prices, ["currency"], "minute", window_size, sum_columns
            )
            .filter(~col("leaving"))
            .withColumn(name, col("window_sum") / col("window_trades"))
        )
    return minute_prices.select("currency", minute_label(), "price", *MOVING_WINDOWS)


def smoothed_prices(trades: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each currency's minute prices with an exponential moving average over its history."""
    prices = _minute_prices(trades).select("currency", "minute", "price")
    smoothed = smooth_exponentially(prices, ["currency"], "minute", "price", alpha)
    return smoothed.select("currency", minute_label(), "price", "smoothed")


def downsample_for_chart(history: DataFrame, n_slices: int = 1000) -> DataFrame:
    """Downsample ``(row_id, epoch_s, price)`` rows into equal time slices, one per pixel column.

    Plotting each slice's first, minimum, maximum and last price looks the same as plotting the
    full series (Jugel et al., "M4: A Visualization-Oriented Time Series Data Aggregation").
    """
    points = history.filter(col("epoch_s").isNotNull() & is_finite("price")).select(
        MINUTE.of_epoch("epoch_s"), "row_id", "price"
    )
    first_minute, last_minute = (
        points.agg(F.min("minute"), F.max("minute")).fillna(0).first()
    )
    slice_no = floor_div(
        (col("minute") - first_minute) * n_slices, last_minute - first_minute + 1
    )
    sort_key = struct("minute", "row_id", "price")
    return points.groupBy(slice_no.cast("int").alias("slice_no")).agg(
        count("*").alias("n_rows"),
        MINUTE.start(F.min("minute")).alias("first_ts"),
        F.min(sort_key)["price"].alias("first_price"),
        MINUTE.start(F.max("minute")).alias("last_ts"),
        F.max(sort_key)["price"].alias("last_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
