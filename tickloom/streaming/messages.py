"""Streaming jobs for raw feed ingestion, trade deduplication and sequence gap detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import DAY, epoch_day_to_date
from tickloom.operators.ordered import forward_fill
from tickloom.sinks.parquet import write_table
from tickloom.sources.feed import stream_json_feed
from tickloom.sources.tables import SCHEMAS, create_literal_df
from tickloom.streaming.base import IncrementalMergeJob, StreamJob
from tickloom.workspace import materialize

# Sequence numbers per window partition, which bounds the size of each sort.
SEQUENCE_BLOCK_SIZE = 1 << 18
# Bitmap words per table partition. Each word tracks 64 sequence numbers.
BITMAP_WORDS_PER_PARTITION = 1 << 14
# Number of hash buckets used to partition per-channel state.
CHANNEL_GROUPS = 8


def _channel_group() -> Column:
    return pmod(xxhash64("channel_id"), lit(CHANNEL_GROUPS))


class FeedLanding(StreamJob):
    """Writes all feed messages unchanged to Parquet, partitioned by received date.

    Spark's file sink logs the files of each committed batch, so readers see messages exactly once.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the message writer, partitioned by ``received_date``."""
        dated_df = stream.withColumn(
            "received_date", epoch_day_to_date(DAY.of("received_at"))
        )
        return {
            "table": self.appending(table=dated_df)["table"].partitionBy(
                "received_date"
            )
        }

    def read(self) -> DataFrame:
        """Return the ingested messages."""
        schema = f"{SCHEMAS['feed_messages']}, received_date date"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")


class RawArchive(FeedLanding):
    """Archives a JSON feed with each message's raw text, so any field can be parsed later."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writer. Malformed messages are stored as raw text, not labelled as errors."""
        masked_cols = {
            name: when(col("readable"), col(name)) for name in ("kind", "detail")
        }
        return super().writers(stream.withColumns(masked_cols))

    def read(self) -> DataFrame:
        """Return every raw feed line with its parsed columns."""
        raw_schema = "landing_id string, raw_text string, readable boolean"
        schema = f"{raw_schema}, {SCHEMAS['feed_messages']}, received_date date"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")


def archive_json_feed(
    spark: SparkSession, feed_path: str, folder: str, fields: Mapping[str, str]
) -> DataFrame:
    """Ingest new files from ``feed_path`` into the archive in ``folder`` and return the archive."""
    return RawArchive(spark, folder).catch_up(
        stream_json_feed(spark, feed_path, fields=fields)
    )


class TradeDedup(IncrementalMergeJob):
    """Appends the first trade message per channel and sequence number to ``<folder>/trades``.

    Duplicates are detected indefinitely without scanning past trades: the state table is a bitmap
    with one bit per emitted sequence number, stored in 64-bit words.
    """

    _VALUES = ("msg_id", "currency", "ts", "price", "amount")
    _TRADES_SCHEMA = (
        "channel_id bigint, seq_no bigint, msg_id bigint, currency string, ts timestamp, "
        "price double, amount double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition = (
            floor_div("word", BITMAP_WORDS_PER_PARTITION) * CHANNEL_GROUPS
            + _channel_group()
        )
        schema = "channel_id bigint, word bigint, seen bigint"
        super().__init__(spark, folder, schema, partition, self._unite)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's new trades, then mark them as seen. A replay overwrites its output."""
        first_received = F.min(struct("received_at", *self._VALUES))
        trades_df = (
            batch.filter((col("kind") == "trade") & col("seq_no").isNotNull())
            .groupBy("channel_id", "seq_no")
            .agg(*(first_received[name].alias(name) for name in self._VALUES))
            .withColumn("word", shiftright("seq_no", 6))
        )
        bit_index = col("seq_no").bitwiseAND(63).cast("int")
        if not self.table.is_empty:
            trades_df = materialize(trades_df)
            bitmap_df = self.table.read(self.table.partitions_of(trades_df))
            trades_df = trades_df.join(
                bitmap_df, ["channel_id", "word"], "left"
            ).filter(col("seen").isNull() | (getbit("seen", bit_index) == 0))
        new_trades_df = write_table(
            trades_df.select("channel_id", "seq_no", *self._VALUES),
            f"{self.folder}/trades/batch={batch_id}",
            mode="overwrite",
        )
        bitmap_updates_df = new_trades_df.select(
            "channel_id",
            shiftright("seq_no", 6).alias("word"),
            call_function("shiftleft", lit(1).cast("long"), bit_index).alias("seen"),
        )
        self.table.write(self._unite(bitmap_updates_df), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated trades."""
        if self.table.is_empty:
            return create_literal_df(self.spark, [], self._TRADES_SCHEMA)
        trades_df = self.spark.read.schema(self._TRADES_SCHEMA).parquet(
            f"{self.folder}/trades"
        )
        return trades_df.drop("batch")

    @staticmethod
    def _unite(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy("channel_id", "word").agg(bit_or("seen").alias("seen"))


class SequenceGaps(IncrementalMergeJob):
    """Tracks gaps between the sequence numbers received on each channel.

    The table stores each contiguous run of received numbers and the open gap before it, so state
    grows with the number of gaps rather than messages. Each batch appends only its own runs. When
    these are merged with earlier runs, late messages connect adjacent runs and close their gaps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "channel_id bigint, first_missing bigint, run_start bigint, run_end bigint"
        )
        super().__init__(spark, folder, schema, _channel_group(), self._combine)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's contiguous runs of sequence numbers."""
        seq_no = col("seq_no")
        received_df = batch.filter(seq_no.isNotNull()).select(
            "channel_id", seq_no.alias("run_start"), seq_no.alias("run_end")
        )
        runs_df = materialize(_merge_runs(received_df.distinct()))
        self.table.write(_add_gap_start(runs_df), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the open gaps as inclusive ranges."""
        gaps_df = self.table.read().filter(col("first_missing").isNotNull())
        return gaps_df.select(
            "channel_id",
            "first_missing",
            (col("run_start") - 1).alias("last_missing"),
            (col("run_start") - col("first_missing")).alias("n_missing"),
        )

    @staticmethod
    def _combine(runs_df: DataFrame) -> DataFrame:
        return _add_gap_start(_merge_runs(runs_df))


def _merge_runs(runs_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs. No input or output run crosses a block boundary."""
    block_window = Window.partitionBy("channel_id", "block").orderBy(
        "run_start", "run_end"
    )
    prev_max_end = F.max("run_end").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("block", floor_div("run_start", SEQUENCE_BLOCK_SIZE))
        .withColumn("breaks", col("run_start") - prev_max_end > 1)
        .withColumn("run", count_if("breaks").over(block_window))
        .groupBy("channel_id", "block", "run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .drop("block", "run")
    )


def _add_gap_start(runs_df: DataFrame) -> DataFrame:
    """Add ``first_missing``, the start of the gap before each run, or null if there is no gap."""
    filled_df = forward_fill(
        runs_df,
        ["channel_id"],
        "run_start",
        ["run_end"],
        SEQUENCE_BLOCK_SIZE,
        strictly_before=True,
    )
    expected_start = col("last_run_end") + 1
    first_missing = when(expected_start < col("run_start"), expected_start)
    return filled_df.select(*runs_df.columns, first_missing.alias("first_missing"))
