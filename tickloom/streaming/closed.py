"""Append-only window aggregations, published once the watermark passes the end of the window.

A trade is classified as on time by its own arrival delay, regardless of its micro-batch. In a
feed ordered by arrival, on-time trades are never behind the watermark, so Spark drops none. If an
out-of-order file causes one to be dropped, the job fails with ``OutOfOrderFeedError``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.time import MINUTE, minute_label
from tickloom.operators.trades import positive
from tickloom.streaming.base import StreamJob, filter_trade_messages

# Watermark delay: how long a minute window stays open for trades before it is published.
ALLOWED_DELAY_SECONDS = 600

SWING_WINDOW = "15 minutes"
SWING_SLIDE = "5 minutes"
SWING_THRESHOLD = 0.004

# Spark's initial watermark is the epoch, so shift event times to avoid dropping pre-epoch rows.
_SHIFT_MINUTES = 2_000_000_000


def _is_on_time() -> Column:
    delay = unix_micros("received_at") - unix_micros("ts")
    return delay.between(0, ALLOWED_DELAY_SECONDS * 1_000_000)


def _aggregate_minute_windows(trades: DataFrame) -> DataFrame:
    """Aggregate on-time trades to ``(currency, window, n_trades, price_sum)`` with a watermark."""
    shifted_ts = timestamp_micros(unix_micros("ts") + _SHIFT_MINUTES * 60_000_000)
    return (
        trades.filter(_is_on_time())
        .withColumn("event_time", shifted_ts)
        .withWatermark("event_time", f"{ALLOWED_DELAY_SECONDS} seconds")
        .groupBy("currency", window("event_time", "1 minute"))
        .agg(count("*").alias("n_trades"), F.sum("price").alias("price_sum"))
    )


def _window_start_minute() -> Column:
    """Return the start minute of a row's ``window``, undoing the event time shift."""
    return MINUTE.of("window.start") - _SHIFT_MINUTES


class ClosedMinutes(StreamJob):
    """Publishes each minute's totals. Trades that are not on time go to ``<folder>/late``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """The closed minutes, and the trades that were not on time."""
        trades = filter_trade_messages(stream)
        minute_totals = _aggregate_minute_windows(trades).select(
            "currency", minute_label(_window_start_minute()), "n_trades", "price_sum"
        )
        return self.appending(table=minute_totals, late=trades.filter(~_is_on_time()))

    def read(self) -> DataFrame:
        """Read the minute totals published so far."""
        schema = (
            "currency string, minute_label string, n_trades bigint, price_sum double"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")


class PriceSwings(StreamJob):
    """Reports sliding windows where the relative range of minute prices exceeds ``threshold``.

    Comparing minute means instead of individual trades keeps one outlier from raising an alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SWING_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self._threshold = threshold

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a writer for the finalized windows that contain a price swing."""
        mean_price = col("price_sum") / col("n_trades")
        swings = (
            _aggregate_minute_windows(positive(filter_trade_messages(stream)))
            .groupBy("currency", window("window", SWING_WINDOW, SWING_SLIDE))
            .agg(
                count("*").alias("n_minutes"),
                F.min(mean_price).alias("low_price"),
                F.max(mean_price).alias("high_price"),
            )
            .filter(col("high_price") > col("low_price") * (1 + self._threshold))
            .withColumn("window_start", MINUTE.start(_window_start_minute()))
        )
        return self.appending(table=swings.drop("window"))

    def read(self) -> DataFrame:
        """Read the price swings reported so far."""
        schema = (
            "currency string, window_start timestamp, n_minutes bigint, low_price double, "
            "high_price double"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")
