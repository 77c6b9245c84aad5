"""Streaming per-currency aggregates over all trades: minute totals, sliding VWAP and a ticker."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.time import MINUTE, minute_label
from tickloom.operators.ordered import latest_rows
from tickloom.operators.trades import add_up, bucket_totals, trade_size
from tickloom.sinks.table import StoredTable, by_month
from tickloom.sources.ticks import aggregate_tick_lines
from tickloom.streaming.base import (
    IncrementalMergeJob,
    StreamJob,
    filter_trade_messages,
)

VWAP_WINDOW = "15 minutes"
VWAP_SLIDE = "5 minutes"

_KEYS = ("currency", "minute")
_TOTALS_SCHEMA = "currency string, minute bigint, n_trades bigint, price_sum double"
_sum_minute_totals = partial(add_up, keys=_KEYS)


class MinuteTotals(IncrementalMergeJob):
    """Maintains the trade count and price sum per currency and minute, including late trades."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _TOTALS_SCHEMA, by_month(), _sum_minute_totals)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's totals to the stored totals."""
        self.table.write(bucket_totals(filter_trade_messages(batch)), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read().select(
            "currency", minute_label(), "n_trades", "price_sum"
        )


class SlidingVwap(IncrementalMergeJob):
    """Maintains the sliding volume-weighted average price per currency, including late trades."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "currency string, minute bigint, n_trades bigint, volume double, turnover double"
        super().__init__(spark, folder, schema, by_month(), _sum_minute_totals)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Update window totals, pre-aggregating by minute to avoid copying trades per window."""
        size = trade_size()
        minute_totals_df = (
            filter_trade_messages(batch)
            .filter(size > 0)
            .groupBy("currency", MINUTE.of("ts"))
            .agg(
                count("*").alias("n_trades"),
                F.sum(size).alias("volume"),
                F.sum(col("price") * size).alias("turnover"),
            )
        )
        windowed_df = (
            minute_totals_df.withColumn(
                "window", window(MINUTE.start(), VWAP_WINDOW, VWAP_SLIDE)
            )
            .withColumn("minute", MINUTE.of("window.start"))
            .drop("window")
        )
        self.table.write(_sum_minute_totals(windowed_df), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the VWAP of every window with trades, including windows that are still open."""
        return self.table.read().select(
            "currency",
            MINUTE.start().alias("window_start"),
            "n_trades",
            "volume",
            (col("turnover") / col("volume")).alias("vwap"),
        )


class LatestPrices(StreamJob):
    """Tracks the latest trade by event time and the trade count per channel and currency.

    State is bounded at one row per channel and currency, so it is kept in Spark's state store
    and mirrored to the table for readers.
    """

    _KEYS = ("channel_id", "currency")
    _RANKING = ("ts", "seq_no", "msg_id", "price")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "channel_id bigint, currency string, msg_id bigint, ts timestamp, price double, "
            "n_trades bigint, seq_no bigint"
        )
        # Counts only increase, so the row with the higher count is newer and replay is idempotent.
        keep_latest = partial(
            latest_rows, keys=self._KEYS, ranking=("n_trades", *self._RANKING)
        )
        self.table = StoredTable(spark, f"{folder}/table", schema, lit(0), keep_latest)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a writer that upserts the rows updated by each batch."""
        latest_df = latest_rows(
            filter_trade_messages(stream),
            self._KEYS,
            self._RANKING,
            count("*").alias("n_trades"),
        )
        return {
            "table": latest_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        """Return the current prices."""
        return self.table.read().drop("seq_no")

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.write(updates_df, batch_id=batch_id)


class TickFileIngest(IncrementalMergeJob):
    """Aggregates trade files into minute totals and writes invalid lines to ``quarantine``.

    Totals are keyed by file name, so a dataset whose parts span several batches counts as one file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        combine = partial(add_up, keys=("file_name", *_KEYS))
        super().__init__(
            spark, folder, f"file_name string, {_TOTALS_SCHEMA}", by_month(), combine
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Aggregate the batch's lines. A replayed batch overwrites its own quarantine partition."""
        totals_df, rejected_df = aggregate_tick_lines(
            batch, by=("file_name", "currency")
        )
        rejected_df.write.parquet(
            f"{self.folder}/quarantine/batch={batch_id}", mode="overwrite"
        )
        self.table.write(totals_df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current totals and source file count per currency and minute."""
        file_totals_df = (
            self.table.read().drop("file_name").withColumn("n_files", lit(1))
        )
        return add_up(file_totals_df, _KEYS).select(
            "currency", minute_label(), "n_trades", "price_sum", "n_files"
        )
