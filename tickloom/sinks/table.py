"""Atomic, idempotent upserts and appends to a Parquet table.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses rows if a job fails
midway. Instead, each change is written to a new directory and then committed with a journal
record that lists the table's directories and the inputs they contain.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import MINUTES_PER_DAY
from tickloom.sinks.deliveries import NewDeliveries, find_new_deliveries
from tickloom.sinks.journal import Journal
from tickloom.sources.tables import create_literal_df
from tickloom.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# Partition numbers wrap around at this bound, which keeps the journal record small for any key.
MAX_PARTITIONS = 4096
# This many directories of one generation are compacted into one of the next, so a row is rewritten
# once per 16x growth of its partition. Delivery receipts are compacted at the same threshold.
MAX_FOLDERS_PER_PARTITION = 16


def by_month() -> Column:
    """Return a 30-day partition expression for tables with one or a few rows per ``minute``."""
    return floor_div("minute", 30 * MINUTES_PER_DAY)


@dataclass(frozen=True)
class _Snapshot:
    """``(directory, generation)`` entries per partition, oldest first, and receipt directories."""

    partitions: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    receipts: list[str] = field(default_factory=list)
    batch_id: int | None = None


class StoredTable:
    """A table at ``path`` with one writer and any number of readers.

    ``partition`` is an integer expression over the table's key. It should colocate rows that
    change together in few partitions, e.g. by time or id range. An instance sees a snapshot of
    the table as of when it was opened, plus its own writes.

    There are two update strategies. :meth:`upsert` rewrites the affected partitions
    (copy-on-write), which suits small tables. Large or frequently updated tables take a
    ``combine`` function instead and only append changes (merge-on-read): these are merged with
    the existing rows at read time and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        combine: Transform | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = pmod(partition, lit(MAX_PARTITIONS)).alias("part")
        self._combine = combine
        self._journal = Journal(spark, f"{path}/journal")
        self.version, record = self._journal.latest()
        self._snapshot = _Snapshot(**(record or {}))

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self._snapshot.partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        selected_parts = set(
            self._snapshot.partitions if partitions is None else partitions
        )
        parts_to_merge = selected_parts & self._scattered() if self._combine else set()
        df = self.read_as_written(selected_parts - parts_to_merge)
        return (
            df.unionByName(self._combine(self.read_as_written(parts_to_merge)))
            if parts_to_merge
            else df
        )

    def read_as_written(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but without merging appended changes into the existing rows."""
        return self._scan(self.live_folders(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return existing partitions (at most ``MAX_PARTITIONS``) that may hold keys in ``df``."""
        if self.is_empty:
            return set()
        affected_parts = {
            str(row.part) for row in df.select(self._partition).distinct().collect()
        }
        return affected_parts & self._snapshot.partitions.keys()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed and is being replayed."""
        last_batch_id = self._snapshot.batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._path} holds batch {last_batch_id} but the stream is at batch {batch_id}: "
                "table and checkpoint do not belong together"
            )
        return batch_id == last_batch_id

    def write(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        *,
        batch_id: int | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``df``.

        If the table has a ``combine`` function, the rows of ``df`` must already be combined.
        """
        commit_id = f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        old_snapshot = self._snapshot
        manifest = {}
        generations = {}
        paths_to_compact = []
        for part in old_snapshot.partitions.keys() - set(replacing):
            entries = old_snapshot.partitions[part]
            manifest[part], generations[part] = _plan_compaction(entries)
            paths_to_compact += self._paths(part, entries[len(manifest[part]) :])
        if paths_to_compact:
            df = self._scan(paths_to_compact).unionByName(df)
            df = self._combine(df) if self._combine else df
        for part in self._write_partitions(df, f"rows/{commit_id}"):
            manifest[part] = [
                *manifest.get(part, ()),
                (f"rows/{commit_id}", generations.get(part, 0)),
            ]
        new_snapshot = _Snapshot(
            {part: entries for part, entries in manifest.items() if entries},
            (
                old_snapshot.receipts
                if receipts is None
                else self._add_receipts(receipts, commit_id)
            ),
            old_snapshot.batch_id if batch_id is None else batch_id,
        )
        self._journal.add(self.version + 1, asdict(new_snapshot))
        self.version, self._snapshot = self.version + 1, new_snapshot

    def upsert(
        self,
        updates_df: DataFrame,
        combine: Transform,
        *,
        batch_id: int | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Merge ``updates_df``, which must have one row per key, into the affected partitions.

        ``combine`` takes the union of the existing rows and updates and returns one row per key.
        """
        if not self.is_empty:
            updates_df = materialize(updates_df)
        affected_parts = self.partitions_of(updates_df)
        merged_df = (
            combine(self.read(affected_parts).unionByName(updates_df))
            if affected_parts
            else updates_df
        )
        self.write(merged_df, affected_parts, batch_id=batch_id, receipts=receipts)

    def unmerged(
        self, input_df: DataFrame, delivery_cols: Sequence[str]
    ) -> NewDeliveries | None:
        """Return the rows and receipts of deliveries not yet merged into the table, if any."""
        return find_new_deliveries(input_df, delivery_cols, self._receipts())

    def upsert_once(
        self,
        input_df: DataFrame,
        delivery_cols: Sequence[str],
        aggregate: Transform,
        combine: Transform,
    ) -> None:
        """Upsert ``aggregate(input_df)``, skipping deliveries that were already merged."""
        if new_deliveries := self.unmerged(input_df, delivery_cols):
            self.upsert(
                aggregate(new_deliveries.rows),
                combine,
                receipts=new_deliveries.receipts,
            )

    def compact(self) -> None:
        """Compact each partition into a single directory, so that reads need no merging."""
        if fragmented_parts := self._scattered():
            self.write(self.read(fragmented_parts), replacing=fragmented_parts)

    def live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories referenced by the current snapshot."""
        return [
            path
            for part, entries in self._snapshot.partitions.items()
            if partitions is None or part in partitions
            for path in self._paths(part, entries)
        ]

    def _scattered(self) -> set[str]:
        return {
            part
            for part, entries in self._snapshot.partitions.items()
            if len(entries) > 1
        }

    def _paths(self, part: str, entries: Iterable[tuple[str, int]]) -> list[str]:
        return [f"{self._path}/{directory}/part={part}" for directory, _ in entries]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _receipts(self) -> DataFrame | None:
        paths = [f"{self._path}/{directory}" for directory in self._snapshot.receipts]
        return self._spark.read.parquet(*paths) if paths else None

    def _add_receipts(self, receipts: DataFrame, commit_id: str) -> list[str]:
        receipt_dirs = self._snapshot.receipts
        if len(receipt_dirs) >= MAX_FOLDERS_PER_PARTITION:
            receipts = receipts.unionByName(self._receipts())
            receipt_dirs = []
        receipts.write.parquet(f"{self._path}/receipts/{commit_id}")
        return [*receipt_dirs, f"receipts/{commit_id}"]

    def _write_partitions(self, df: DataFrame, directory: str) -> set[str]:
        output_path = f"{self._path}/{directory}"
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.select("*", self._partition).hint("rebalance", "part")
        rebalanced_df.write.partitionBy("part").parquet(output_path)
        output_files = (
            self._spark.read.schema(self._schema).parquet(output_path).inputFiles()
        )
        return {re.findall(r"/part=(\d+)/", file)[-1] for file in output_files}


def _plan_compaction(
    entries: list[tuple[str, int]],
) -> tuple[list[tuple[str, int]], int]:
    """Return the entries that need no compaction yet and the generation of the next directory."""
    generation = 0
    threshold = MAX_FOLDERS_PER_PARTITION
    while [gen for _, gen in entries[-threshold:]] == [generation] * threshold:
        entries, generation = entries[:-threshold], generation + 1
    return entries, generation


def superseded_folders(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(folder, n_bytes)`` for each data directory the table at ``path`` no longer uses.

    These can be deleted once no reader is using an older version. Directories of in-progress
    writes are excluded.
    """
    version, record = Journal(spark, f"{path}/journal").latest()
    if record is None:
        raise FileNotFoundError(f"there is no stored table in {path}")
    partitions = _Snapshot(**record).partitions.items()
    live_dirs = [
        [f"{directory}/part={part}"]
        for part, entries in partitions
        for directory, _ in entries
    ]
    files = spark.read.format("binaryFile").load(
        f"{path}/rows", recursiveFileLookup=True
    )
    return (
        files.groupBy(regexp_replace("path", r"/[^/]*\z", "").alias("folder"))
        .agg(F.sum("length").alias("n_bytes"))
        .withColumn("name", substring_index("folder", "/", -3))
        .filter(
            regexp_extract("name", r"\Arows/([0-9]+)-", 1).try_cast("long") <= version
        )
        .join(create_literal_df(spark, live_dirs, "name string"), "name", "left_anti")
        .drop("name")
    )
