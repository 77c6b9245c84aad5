"""Range partitioning into byte-balanced shards using histogram sort (Kale and Krishnan, 1993).

Keys and sizes are materialised once, without the text. Each pass computes exact byte counts
between candidate boundaries, and the next pass refines only the ranges where a boundary is still
too far from its target. Once all splitters are within tolerance, the rows are shuffled once.

Additional splitters divide large shards into partitions (pieces), so no task sorts more than one
piece. The histograms count rows as well as bytes, so each partition's first slot is known upfront.

Edge cases: null text counts as zero bytes. Rows with equal keys stay in one shard, unless that
would miss the target by more than both the tolerance and half the largest document; the group is
then split by a hash of ``doc_id``. Rows with the same key and ``doc_id`` (including null) get
consecutive slots. Null keys sort first. Small inputs may leave some shards empty, and empty input
gives empty output. Existing ``size``, ``shard`` and ``slot`` columns are overwritten; all other
columns are preserved.
"""

import bisect
import json
import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.frames import unique_column_name, materialize, text_or_empty
from tickloom.sources.tables import create_literal_df

ID_BYTES = 8
PIECE_BYTES = 1 << 30
PROBES_PER_PASS = 4096
MIN_PROBES_PER_RANGE = 16
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


class _KeyRange(NamedTuple):
    """An inclusive key range in one scope, with the byte and row counts before and within it."""

    scope: int
    low: int
    high: int
    bytes_before: int
    rows_before: int
    n_bytes: int
    n_rows: int

    def miss(self, target: float) -> float:
        """Return the distance from the ``target`` byte offset to the nearest range boundary."""
        return min(
            target - self.bytes_before, self.bytes_before + self.n_bytes - target
        )


class _Splitter(NamedTuple):
    """A boundary just before (``after`` is 0) or after (1) rows with this key and tie-breaker."""

    key: int
    tie: int
    after: int
    rows_before: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a consecutive 0-based position within the shard.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Row size is the text's UTF-8 byte length plus 8.
        n_shards: Number of shards. Shards are numbered from 0 in key order.
        key: Integer sort key. Defaults to a hash of the text, which randomises the corpus order
            and keeps identical texts adjacent.
        tolerance: Allowed deviation of a splitter from its target, as a fraction of partition size.
        piece_bytes: Approximate maximum size of the partition that a single task sorts.
    """
    if n_shards < 1 or piece_bytes < 1 or not tolerance >= 0:
        raise ValueError(
            "n_shards and piece_bytes must be positive, and tolerance not negative"
        )
    key = xxhash64(text_or_empty()) if key is None else key.cast("long")
    sort_key = struct(
        coalesce(key, lit(_LEAST)).alias("key"), xxhash64("doc_id").alias("tie")
    )
    size = octet_length(text_or_empty()).cast("long") + ID_BYTES
    keys = docs.select(sort_key.alias("place"), size.alias("size")).select(
        "place.*", "size"
    )
    splitters = _find_splitters(
        materialize(keys, "shard-keys"), n_shards, tolerance, piece_bytes
    )

    row_offsets = [0, *(splitter.rows_before for splitter in splitters)]
    partitions_per_shard = len(row_offsets) // n_shards
    first_slots = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    sort_col = unique_column_name(docs, "order")
    partition_col = unique_column_name(docs, "piece")
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(col(sort_col)["key"], sort_col)
    )
    return (
        docs.withColumns({sort_col: sort_key, "size": size})
        .withColumn(partition_col, _count_splitters_before(col(sort_col), splitters))
        .repartitionById(len(row_offsets), col(partition_col))
        .withColumn(
            "shard", floor(col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            _array_literal(first_slots, "long")[col(partition_col)] + row_number - 1,
        )
        .drop(sort_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Returns ``shard``, ``n_docs`` and ``n_bytes``, computed by reading the files back.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    written_docs = sharded_docs.sparkSession.read.schema(
        "size long, shard int"
    ).parquet(output_dir)
    return written_docs.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("size").alias("n_bytes")
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array from one JSON literal, avoiding an expression per element for long lists."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _count_splitters_before(sort_key: Column, splitters: list[_Splitter]) -> Column:
    """Count the splitters that precede a row, using binary search."""
    boundaries = _array_literal(
        [s._asdict() for s in splitters], "struct<key: long, tie: long, after: int>"
    )
    search_key = sort_key.withField("after", lit(0))
    strides = _array_literal(
        [1 << bit for bit in range(len(splitters).bit_length())][::-1], "int"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundaries, acc + stride - 1) <= search_key, acc + stride
        ).otherwise(acc),
    )


def _find_splitters(
    keys: DataFrame, n_shards: int, tolerance: float, piece_bytes: int
) -> list[_Splitter]:
    """Return the partition boundaries in order; every shard has the same number of partitions."""
    n_rows, n_bytes, max_row_size, min_key, max_key = keys.agg(
        count("*"), F.sum("size"), F.max("size"), F.min("key"), F.max("key")
    ).first()
    if not n_rows:
        return [_Splitter(_LEAST, _LEAST, 0, 0)] * (n_shards - 1)
    n_partitions = n_shards * math.ceil(n_bytes / n_shards / piece_bytes)
    tolerance_bytes = tolerance * n_bytes / n_partitions
    targets = [n_bytes * i / n_partitions for i in range(1, n_partitions)]

    full_range = _KeyRange(0, min_key, max_key, 0, 0, n_bytes, n_rows)
    sort_keys = keys.select(lit(0).alias("scope"), "key", "size")
    key_ranges = _narrow_ranges(
        sort_keys, dict.fromkeys(targets, full_range), tolerance_bytes
    )
    skewed_ranges = {
        target: key_range._replace(scope=key_range.low, low=_LEAST, high=_GREATEST)
        for target, key_range in key_ranges.items()
        if key_range.miss(target) > max(tolerance_bytes, max_row_size / 2)
    }
    tiebreak_keys = keys.select(
        col("key").alias("scope"), col("tie").alias("key"), "size"
    )
    tiebreak_ranges = _narrow_ranges(tiebreak_keys, skewed_ranges, tolerance_bytes)

    splitters = []
    for target, key_range in (key_ranges | tiebreak_ranges).items():
        after = int(target > key_range.bytes_before + key_range.n_bytes / 2)
        boundary, tie_sentinel = (
            (key_range.high, _GREATEST) if after else (key_range.low, _LEAST)
        )
        sort_key = (
            (key_range.scope, boundary)
            if target in tiebreak_ranges
            else (boundary, tie_sentinel)
        )
        splitters.append(
            _Splitter(
                *sort_key, after, key_range.rows_before + after * key_range.n_rows
            )
        )
    return splitters


def _narrow_ranges(
    keys: DataFrame, ranges: dict[float, _KeyRange], tolerance_bytes: float
) -> dict[float, _KeyRange]:
    """Narrow each target's range until a boundary is within tolerance or only one key remains."""
    ranges = dict(ranges)
    while unresolved := {
        r
        for target, r in ranges.items()
        if r.miss(target) > tolerance_bytes and r.low < r.high
    }:
        subranges = _histogram(keys, unresolved)
        for target, parent in ranges.items():
            if parent in unresolved:
                n_before = bisect.bisect(
                    subranges[parent],
                    target,
                    key=lambda subrange: subrange.bytes_before,
                )
                ranges[target] = subranges[parent][n_before - 1]
    return ranges


def _histogram(
    keys: DataFrame, ranges: set[_KeyRange]
) -> dict[_KeyRange, list[_KeyRange]]:
    """Split each range into equal-width bins and count the bytes and rows in each bin.

    Keys in a range share a bit prefix, so an equi-join can select its rows. Collects at most
    ``PROBES_PER_PASS`` rows to the driver, or ``MIN_PROBES_PER_RANGE`` per range if that is more.
    """
    suffix_bits = max(((r.low ^ r.high) % (1 << 64)).bit_length() for r in ranges)
    n_probes = max(PROBES_PER_PASS // len(ranges), MIN_PROBES_PER_RANGE)
    bin_id = shiftright("key", max(suffix_bits - int(math.log2(n_probes)), 0))
    key_prefix = shiftright("key", suffix_bits) if suffix_bits < 64 else lit(0)
    ranges_by_id = {
        (r.scope, r.low >> suffix_bits if suffix_bits < 64 else 0): r for r in ranges
    }
    range_ids = create_literal_df(
        keys.sparkSession,
        [[range_id] for range_id in ranges_by_id],
        "range array<long>",
    )
    bin_stats = (
        keys.withColumn("range", array("scope", key_prefix).cast("array<long>"))
        .join(broadcast(range_ids), "range", "left_semi")
        .groupBy("range", bin_id.alias("cell"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    subranges = defaultdict(list)
    for range_id, _, low, high, n_bytes, n_rows in sorted(bin_stats.collect()):
        parent = ranges_by_id[tuple(range_id)]
        previous = (
            subranges[parent][-1]
            if subranges[parent]
            else parent._replace(n_bytes=0, n_rows=0)
        )
        offsets = (
            previous.bytes_before + previous.n_bytes,
            previous.rows_before + previous.n_rows,
        )
        subranges[parent].append(
            _KeyRange(parent.scope, low, high, *offsets, n_bytes, n_rows)
        )
    return subranges
