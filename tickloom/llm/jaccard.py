"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Deduplicate documents with identical shingle sets into one set.
2. Prune sets whose prefix contains only unique shingles, since they cannot match. A hash-based
   sample of the shingles proves this for most of a corpus; all other sets become candidates.
3. Count the candidates' shingles to order them and bucket them by frequency. Each prefix yields
   signatures from single shingles and combinations (:mod:`tickloom.llm.shingles`).
4. Group *equivalent sets*, which differ only in shingles that no other set has, under one
   representative. A template with a serial number thus costs the same however often it occurs.
5. Verify sets that share a signature against all their shingles, in blocks
   (:mod:`tickloom.llm.verification`). Connected components group the links into clusters.

Candidates are never capped, document pairs are never shuffled, and a large group of near-duplicates
is spread over many tasks. Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.

Edge cases: a null text, or one without words, has an empty set and matches nothing. Texts are never
truncated. The threshold is inclusive. Duplicate rows count as one document, and different texts
with the same ``doc_id`` each get a row. A row with a null ``doc_id`` matches nothing and has no
cluster. Empty input gives empty output, and extra columns never cause name collisions.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.columns import compute_once
from tickloom.llm.arrays import sizes_to_offsets, mix64, segment_sums
from tickloom.llm.batches import to_list_array, map_texts, to_struct_array
from tickloom.llm.components import connected_components
from tickloom.llm.frames import materialize
from tickloom.llm.shingles import prefix_signatures, shingle_sets
from tickloom.llm.verification import BLOCK_SETS, verify_candidates
from tickloom.operators.joins import with_join_hint

_FINGERPRINT_COLUMNS = ["high", "low"]


def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected
    component, including its own) and ``n_links`` (the number of other documents it matches directly).
    """
    return _cluster_documents(docs, width, threshold, block_sets).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate each cluster to the document with the smallest ``doc_id``, keeping all columns.

    If different texts share a ``doc_id`` and any of them is kept, all of them are kept.
    """
    keep_flags = (
        _cluster_documents(docs, width, threshold, BLOCK_SETS)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    duplicate_ids = materialize(keep_flags.filter("NOT stays OR n_rows > 1"), "surplus")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = with_join_hint(ids.select("doc_id"), ids.count())
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    ids_to_dedupe = duplicate_ids.filter("stays")
    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if ids_to_dedupe.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(ids_to_dedupe, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, block_sets: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select("doc_id", "text")
    members = (
        _compute_shingles(docs, width, share=0)
        .groupBy("doc_id", *_FINGERPRINT_COLUMNS, "size")
        .count()
    )
    members = materialize(members.withColumnRenamed("count", "n_rows"), "members")
    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    sets = members.filter(is_linkable).groupBy(*_FINGERPRINT_COLUMNS, "size")
    sets = materialize(
        sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")), "sets"
    )

    candidates = materialize(
        _find_candidates(docs, sets, width, exact_threshold), "suspects"
    )
    signatures = materialize(
        _compute_signatures(docs, candidates, width, exact_threshold), "signed"
    )
    linked_sets = (
        _link_similar_sets(signatures, exact_threshold, block_sets)
        .join(candidates.select("set_id", *_FINGERPRINT_COLUMNS), "set_id")
        .join(
            candidates.selectExpr("set_id AS root", "doc_id AS component_id"),
            "root",
            "left",
        )
    )
    set_components = sets.join(linked_sets, _FINGERPRINT_COLUMNS, "left").selectExpr(
        *_FINGERPRINT_COLUMNS,
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    clusters = materialize(set_components.filter("n_links > 0"), "classes")
    return members.join(clusters, _FINGERPRINT_COLUMNS, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(when(is_linkable, col("component_id")), "doc_id").alias(
            "component_id"
        ),
        coalesce(when(is_linkable, col("n_links")), lit(0)).alias("n_links"),
        "n_rows",
    )


def _compute_shingles(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Return each row's set size, fingerprint and the shingles in a ``share`` of the hash space."""
    schema = "size long, high long, low long, shingles array<long>"
    summary = compute_once(
        map_texts(docs, partial(_summarize_shingle_sets, width, share), schema)
    )
    return docs.select("doc_id", summary.alias("found")).select("doc_id", "found.*")


def _summarize_shingle_sets(width: int, share: float, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    is_sampled = hashes >> 32 < int(share * (1 << 32))
    return to_struct_array(
        size=np.diff(offsets),
        high=segment_sums(hashes, offsets, np.uint64).view(np.int64),
        low=segment_sums(mix64(hashes), offsets, np.uint64).view(np.int64),
        shingles=to_list_array(
            hashes[is_sampled].view(np.int64),
            sizes_to_offsets(segment_sums(is_sampled, offsets)),
        ),
    )


def _meets_threshold(threshold: Fraction, n_shared: Column) -> Column:
    return (
        n_shared.cast("long") * threshold.denominator
        >= col("size") * threshold.numerator
    )


def _find_candidates(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Prune sets proven to have too many unique shingles, and number the rest in ``doc_id`` order.

    Sampling twice the fraction that a match may lack prunes sets that are at least half unique.
    """
    unique_counts = (
        _compute_shingles(docs, width, share=2 * (1 - threshold))
        .select("doc_id", "high", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "high")),
            F.max("high").alias("last"),
        )
        .filter("high = last")
        .groupBy("doc_id", "high")
        .agg(count("*").alias("n_own"))
    )
    candidates = sets.join(unique_counts, ["doc_id", "high"], "left").filter(
        _meets_threshold(threshold, col("size") - coalesce("n_own", lit(0)))
    )
    return candidates.orderBy("doc_id").withColumn(
        "set_id", monotonically_increasing_id()
    )


def _compute_signatures(
    docs: DataFrame, candidates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return shared ``shingles`` and prefix ``signatures`` for candidates with enough overlap."""
    candidate_ids = with_join_hint(
        candidates.select("doc_id", "high", "set_id"), candidates.count()
    )
    full_sets = _compute_shingles(
        docs.join(candidate_ids, "doc_id", "left_semi"), width, share=1
    )
    full_sets = materialize(
        full_sets.join(candidate_ids, ["doc_id", "high"]).select("set_id", "shingles"),
        "shingles",
    )
    occurrences = full_sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = materialize(
        occurrences.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )

    @arrow_udf("array<long>")
    def signatures_udf(
        shingles: pa.Array, counts: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        signatures = [
            prefix_signatures(
                s.values.to_numpy().view(np.uint64), c.values, size, threshold
            )
            for s, c, size in zip(shingles, counts, sizes.to_pylist(), strict=True)
        ]
        return pa.array(
            [hashes.view(np.int64) for hashes in signatures], pa.list_(pa.int64())
        )

    return (
        occurrences.join(frequencies.hint("shuffle_hash"), "shingle")
        .groupBy("set_id")
        .agg(sort_array(collect_set(struct("count", "shingle"))).alias("shared"))
        .join(
            candidates.select("set_id", "size", "copies").hint("shuffle_hash"), "set_id"
        )
        .filter(_meets_threshold(threshold, F.size("shared")))
        .select(
            "set_id",
            "size",
            "copies",
            col("shared.shingle").alias("shingles"),
            signatures_udf("shared.shingle", "shared.count", "size").alias(
                "signatures"
            ),
        )
    )


def _link_similar_sets(
    signatures: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return each linked set with its per-document ``n_links`` and the ``root`` of its cluster."""
    group_key = struct("size", xxhash64("shingles"), xxhash64("size", "shingles"))
    keyed_sets = signatures.select(
        "set_id",
        "size",
        "copies",
        group_key.alias("likeness"),
        F.size("shingles").alias("n_shared"),
    )
    keyed_sets = materialize(keyed_sets, "twins")
    groups = keyed_sets.groupBy("likeness").agg(
        F.min("set_id").alias("first"), F.sum("copies").alias("all_copies")
    )
    groups = materialize(groups, "first-twins")
    representative_ids = groups.selectExpr("first AS set_id", "all_copies AS copies")
    representatives = signatures.drop("copies").join(
        with_join_hint(representative_ids, groups.count()), "set_id"
    )
    links = materialize(
        verify_candidates(representatives, threshold, block_sets), "links"
    )

    n_shared = col("n_shared").cast("long")
    n_union = 2 * col("size") - n_shared
    matches_in_group = n_shared * threshold.denominator >= n_union * threshold.numerator
    n_group_links = when(matches_in_group, col("all_copies") - col("copies")).otherwise(
        0
    )
    cross_group_counts = links.groupBy(col("set_id").alias("first")).agg(
        F.sum("n_links").alias("n_others")
    )
    groups = materialize(
        groups.join(cross_group_counts, "first", "left").fillna(0, "n_others"),
        "first-twins",
    )
    linked_sets = keyed_sets.join(groups, "likeness").select(
        "set_id", "first", (n_group_links + col("n_others")).alias("n_links")
    )
    linked_sets = materialize(linked_sets.filter("n_links > 0"), "linked")
    edges = links.select("set_id", "leader").union(
        linked_sets.select("set_id", "first")
    )
    roots = connected_components(edges.toDF("a", "b"))
    return linked_sets.join(roots.toDF("set_id", "root"), "set_id", "left")
