"""Exact top-k inner product search, with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one tree for one query block, so neither side is broadcast. The search runs in two phases.
The first covers ``isqrt(n_shards)`` shards. Each query's k-th best score then serves as a lower
bound for the remaining shards, which prunes their trees so that most return no hits.

Edge cases: rows with a null ``vec_id``, a null vector, or a null or non-finite component are
dropped. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by
``vec_id``, keeping the lexicographically greatest vector. Ties go to the smaller ``vec_id``. Values
beyond 64 bits saturate. Empty input gives empty output, and other columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import flatten, segment_ids, concat_ranges
from tickloom.llm.frames import materialize
from tickloom.llm.kdtree import NO_SCORE, KDTree, build_tree, search_tree

# Target number of values per shard or query block: 4 MB, or 8,192 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 19

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Index:
    """A materialised table with one KD-tree per row, for shards 0 to ``n_shards - 1``."""

    trees: DataFrame
    n_shards: int


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows and return ``vec_id`` with ``floor(scale * embedding)`` as ``vector``."""
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda x: floor(x * scale)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_values: int = BLOCK_VALUES) -> Index:
    """Build a sharded KD-tree index from the output of :func:`quantize_embeddings`."""
    n_shards = _n_blocks(vectors, block_values)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"])
        )
        arrays = {name: [values.ravel()] for name, values in tree._asdict().items()}
        return pa.table({"shard": shard["shard"][:1], **arrays})

    trees = (
        _deduplicate_by_id(vectors)
        .withColumn("shard", _block_id("vec_id", n_shards))
        .groupBy("shard")
        .applyInArrow(
            build_shard_tree,
            "shard int, ids array<long>, points array<long>, boxes array<long>",
        )
    )
    return Index(materialize(trees, "kd-trees"), n_shards)


def search(
    index: Index, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the top ``k`` indexed vectors for each query, excluding the query's own id.

    ``queries`` must have ``vec_id`` and ``vector`` columns.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = _n_blocks(queries, block_values)
    queries = _deduplicate_by_id(queries).withColumnRenamed("vec_id", "query_id")
    queries = materialize(
        queries.withColumn("block", _block_id("query_id", n_blocks)), "queries"
    )

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(tree, block, k)
            if len(tree) and len(block)
            else _HITS_SCHEMA.empty_table()
        )

    def search_shard_range(shards: range, bounded_queries: DataFrame) -> DataFrame:
        trees = index.trees.filter(col("shard").between(shards[0], shards[-1]))
        return (
            trees.withColumn("block", _explode_range(range(n_blocks)))
            .groupBy("shard", "block")
            .cogroup(
                bounded_queries.withColumn("shard", _explode_range(shards)).groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        )

    n_initial_shards = math.isqrt(index.n_shards)
    initial_hits = _top_k_hits(
        search_shard_range(
            range(n_initial_shards), queries.withColumn("floor", lit(NO_SCORE))
        ),
        k,
    )
    if n_initial_shards == index.n_shards:
        return initial_hits
    initial_hits = materialize(initial_hits, "first-wave")
    lower_bounds = initial_hits.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    remaining_hits = search_shard_range(
        range(n_initial_shards, index.n_shards),
        queries.join(lower_bounds, "query_id", "left"),
    )
    return _top_k_hits(initial_hits.drop("rank").union(remaining_hits), k)


def _n_blocks(vectors: DataFrame, block_values: int) -> int:
    n_rows, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(n_rows * (n_dims or 1) / block_values))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _block_id(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(n_blocks)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_dims: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and at least ``min_dims``."""
    values, offsets = flatten(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dims)), np.int64)
    matrix[segment_ids(offsets), concat_ranges(0, lengths)] = values
    return matrix


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    ids, points, boxes = (shard[name][0].values.to_numpy() for name in KDTree._fields)
    n_dims = len(points) // len(ids)
    tree = KDTree(ids, points.reshape(-1, n_dims), boxes.reshape(-1, 2 * n_dims))
    query_ids = block["query_id"].to_numpy()
    queries = _to_padded_matrix(block["vector"], n_dims)[:, :n_dims]
    hits = search_tree(
        tree, query_ids, queries, block["floor"].fill_null(NO_SCORE).to_numpy(), k
    )
    hit_indices = np.nonzero(hits.scores != NO_SCORE)
    return pa.table(
        [query_ids[hit_indices[0]], hits.ids[hit_indices], hits.scores[hit_indices]],
        schema=_HITS_SCHEMA,
    )
