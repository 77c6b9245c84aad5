"""Exact Jaccard verification of candidate shingle sets, without shuffling individual set pairs.

Sets that share signatures are packed into blocks of bounded size, and the signature index gives
the block pairs with a signature in common. A block stores each shingle once with a bitmap of the
sets containing it, so near-duplicates use little more space than a single set. Each task verifies
a block or a block pair by multiplying these bit matrices.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from tickloom.llm.arrays import flatten, segment_ids
from tickloom.llm.frames import materialize
from tickloom.operators.joins import with_join_hint

# A group of n near-duplicates is split into blocks of about sqrt(n) sets, clamped to these limits.
# Blocks are made smaller if they would exceed BLOCK_SHINGLES shingles.
BLOCK_SETS, MAX_BLOCK_SETS = 64, 1024
BLOCK_SHINGLES = 1 << 19
# Number of bits unpacked to floats per chunk (16 MB).
MATRIX_ENTRIES = 1 << 22

_LINKS = "set_id long, leader long, n_links long"
_PACKED = (
    "block long, ids array<long>, sizes array<long>, copies array<long>, shingles array<long>, "
    "holders array<byte>"
)


class Block(NamedTuple):
    """A group of sets stored as sorted, distinct ``shingles``, each with a membership bitmap."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    def matrix(self, shingle_indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with a row per selected shingle and a column per set."""
        bits = self.holders.view(np.uint8).reshape(len(self.shingles), -1)[
            shingle_indices
        ]
        return np.unpackbits(bits, axis=1, count=len(self.ids)).astype(np.float32)


def verify_candidates(
    sets: DataFrame, threshold: Fraction, sets_per_block: int
) -> DataFrame:
    """Link candidate sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` has ``set_id``, ``size``, ``copies``, shared ``shingles`` and ``signatures``.
    Each block and block pair emits one row per linked set. Within that block or pair, ``n_links``
    is the total copies of the sets it matches, and ``leader`` is the smallest set ID in its
    connected component.
    """
    blocks = _assign_blocks(sets, sets_per_block)
    block_pairs = materialize(_candidate_block_pairs(blocks), "neighbours")
    assignments = with_join_hint(blocks.select("set_id", "block"), blocks.count())
    packed = sets.drop("signatures").join(assignments, "set_id").groupBy("block")
    packed = materialize(packed.applyInArrow(pack, _PACKED), "blocks")

    def verify_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [_links(block, block, threshold) for block in unpack(batch)]
            )

    def verify_block_pair(pair: pa.Table) -> pa.Table:
        return pa.table(_links(*unpack(pair), threshold))

    return (
        packed.join(with_join_hint(block_pairs, block_pairs.count()), "block")
        .groupBy(least("block", "other"), greatest("block", "other"))
        .applyInArrow(verify_block_pair, _LINKS)
        .union(packed.mapInArrow(verify_within_blocks, _LINKS))
    )


def _assign_blocks(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign a ``block`` to each set that shares a signature, keeping its shared ``signatures``.

    Each set points to the smallest set ID it shares a signature with. Following that pointer twice
    gives its anchor, which groups near-duplicates together even when only indirectly connected.
    """
    postings = sets.select("set_id", "size", explode("signatures").alias("signature"))
    buckets = postings.groupBy("signature").agg(
        F.min("set_id").alias("via"), count("*").alias("n_sets")
    )
    anchored = (
        postings.join(materialize(buckets.filter("n_sets > 1"), "buckets"), "signature")
        .groupBy("set_id", "size")
        .agg(F.min("via").alias("via"), collect_list("signature").alias("signatures"))
    )
    anchored = materialize(anchored, "anchored")
    anchor_lookup = anchored.select("set_id", "via").toDF("via", "anchor")
    anchored = materialize(anchored.join(anchor_lookup, "via"), "anchored")

    block_size = greatest(
        least(sqrt(count("*")), lit(MAX_BLOCK_SETS)), lit(sets_per_block)
    )
    n_blocks = ceil(greatest(count("*") / block_size, F.sum("size") / BLOCK_SHINGLES))
    large_groups = (
        anchored.groupBy("anchor")
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    salt = pmod(xxhash64("set_id"), coalesce("n_blocks", lit(1)))
    return anchored.join(materialize(large_groups, "crowded"), "anchor", "left").select(
        "set_id", "anchor", xxhash64("anchor", salt).alias("block"), "signatures"
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the ``(block, other)`` pairs that may contain matching sets.

    Blocks with the same anchor are random splits of one group, so they are all paired. Across two
    anchors, blocks are paired if each shares a signature with the other's anchor. Joining on
    anchors avoids emitting every block pair of a large group once per signature.
    """
    index = blocks.select(
        explode("signatures").alias("signature"), "anchor", "block"
    ).distinct()
    anchor_edges = (
        index.join(
            index.selectExpr("signature", "anchor AS opposite").distinct(), "signature"
        )
        .filter("anchor != opposite")
        .select("anchor", "opposite", "block")
        .union(blocks.selectExpr("anchor", "anchor AS opposite", "block"))
        .distinct()
    )
    pairs = anchor_edges.join(
        anchor_edges.toDF("opposite", "anchor", "other"), ["anchor", "opposite"]
    )
    return pairs.filter("block != other").select("block", "other")


def pack(sets: pa.Table) -> pa.Table:
    """Serialize the sets of a block into a single row."""
    values, offsets = flatten(sets["shingles"].combine_chunks())
    shingles, shingle_idx = np.unique(values, return_inverse=True)
    bitmaps = np.zeros((len(shingles), (len(sets) + 7) // 8), np.uint8)
    set_idx = segment_ids(offsets)
    np.bitwise_or.at(
        bitmaps, (shingle_idx, set_idx // 8), (0x80 >> set_idx % 8).astype(np.uint8)
    )
    set_columns = (sets[name].to_numpy() for name in ("set_id", "size", "copies"))
    block = Block(*set_columns, shingles, bitmaps.ravel().view(np.int8))
    return pa.table(
        {"block": sets["block"][:1]} | {k: [v] for k, v in block._asdict().items()}
    )


def unpack(rows: pa.Table | pa.RecordBatch) -> list[Block]:
    """Deserialize rows produced by :func:`pack` into blocks."""
    records = zip(*(rows[name] for name in Block._fields), strict=True)
    return [Block(*(field.values.to_numpy() for field in record)) for record in records]


def intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Count the shingles shared by each pair of a left set and a right set."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    counts = np.zeros((len(left.ids), len(right.ids)), np.int64)
    chunk_size = 1 + MATRIX_ENTRIES // sum(counts.shape)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts += (
            left.matrix(left_idx[chunk]).T @ right.matrix(right_idx[chunk])
        ).astype(np.int64)
    return counts


def _links(left: Block, right: Block, threshold: Fraction) -> pa.RecordBatch:
    intersections = intersection_sizes(left, right)
    unions = left.sizes[:, None] + right.sizes - intersections
    is_match = intersections * threshold.denominator >= unions * threshold.numerator
    is_match &= left.ids[:, None] != right.ids
    src, dst = np.nonzero(is_match)
    ids, n_links = left.ids, is_match @ right.copies
    if right is not left:
        dst = dst + len(ids)
        ids = np.append(ids, right.ids)
        n_links = np.append(n_links, left.copies @ is_match)

    component_ids = ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
        np.minimum.at(component_ids, dst, component_ids[src])
    links = pa.record_batch(
        {"set_id": ids, "leader": component_ids, "n_links": n_links}
    )
    return links.filter(n_links > 0)
