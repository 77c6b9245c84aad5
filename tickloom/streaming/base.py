"""Shared code for streaming jobs: trade filtering, triggers and the stored table sink.

Most results must include arbitrarily late trades. No watermark allows that, and without one
Spark's state store would grow unbounded. These jobs therefore run as stateless streams whose
micro-batches are pre-aggregated and appended to a :class:`StoredTable`, which combines them. The
table holds the state, so the cost of a batch depends on its own size, not on the history.
"""

from abc import ABC, abstractmethod
from collections import deque
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.operators.trades import filter_blendable
from tickloom.sinks.table import StoredTable, Transform


class OutOfOrderFeedError(RuntimeError):
    """Raised when rows arrive behind the watermark and are missing from published results."""


def filter_trade_messages(messages: DataFrame) -> DataFrame:
    """Filter to blendable trade messages, excluding quotes, which also carry prices."""
    return filter_blendable(messages.filter(col("kind") == "trade"))


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint and output in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers by output name, configured except for checkpoint and trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def appending(self, **outputs: DataFrame) -> dict[str, DataStreamWriter]:
        """Build writers that append each output exactly once to Parquet at ``<folder>/<name>``."""
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in outputs.items()
        }

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the current result."""
        return self._run(stream, availableNow=True)

    def follow(self, stream: DataFrame, every: str) -> DataFrame:
        """Run with trigger interval ``every`` (e.g. ``"30 seconds"``) until stopped or failed."""
        return self._run(stream, processingTime=every)

    def _run(self, stream: DataFrame, **trigger: bool | str) -> DataFrame:
        with ExitStack() as stack:
            active_queries = deque()
            for name, writer in self.writers(stream).items():
                checkpoint = f"{self.folder}/checkpoints/{name}"
                query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                stack.callback(query.stop)
                active_queries.append(query)
            # Poll round-robin so that a failure in any query stops the others.
            while active_queries:
                query = active_queries.popleft()
                if not query.awaitTermination(timeout=1):
                    active_queries.append(query)
                _raise_on_dropped_rows(query)
        return self.read()


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    """Raise if the watermark dropped any rows, which Spark only reports in progress metrics."""
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise OutOfOrderFeedError(
                f"batch {progress.batchId} had on-time trades of minutes that were already "
                "published without them: feed files must be picked up in order of arrival. "
                "A restart goes on after that batch."
            )


class IncrementalMergeJob(StreamJob):
    """A job that merges each micro-batch into ``table`` exactly once.

    The table commits the batch id atomically with the batch's rows, so a batch that is replayed
    after a restart is detected and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        combine: Transform,
    ) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/table", schema, partition, combine)

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a new micro-batch into the table in one final write tagged with ``batch_id``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a single ``foreachBatch`` writer that calls :meth:`merge` on each new batch."""

        def merge_if_new(batch: DataFrame, batch_id: int) -> None:
            if not self.table.has_batch(batch_id):
                self.merge(batch, batch_id)

        return {"table": stream.writeStream.foreachBatch(merge_if_new)}
