"""Tree search matches brute force exactly and prunes candidates where possible."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_corpus_sql, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.kdtree import NO_SCORE, build_tree, search_tree
from tickloom.llm.search import build_index, quantize_embeddings, search


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_top_k(points, query_id, k):
    scores = points @ points[query_id]
    top_k = sorted(
        (-score, n) for n, score in enumerate(scores.tolist()) if n != query_id
    )[:k]
    return [
        (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, start=1)
    ]


def test_search_matches_brute_force_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).integers(-4, 5, (1_500, 4))
    points[::3] = points[0]
    vectors = quantize_embeddings(
        make_embeddings_df(spark, enumerate(points.astype(float).tolist())), scale=1
    )
    index = build_index(vectors, block_values=1_200)
    assert index.n_shards == 5
    hits_df = search(index, vectors.filter("vec_id % 25 = 0"), k=7, block_values=100)
    assert_rows(
        hits_df,
        [hit for n in range(0, 1_500, 25) for hit in brute_force_top_k(points, n, 7)],
    )


def test_bounds_and_score_threshold_prune_candidates():
    points = np.random.default_rng(1).integers(-1_000, 1_000, (20_000, 3))
    tree = build_tree(np.arange(20_000), points, leaf_size=16)
    query_ids = np.arange(30)
    hits = search_tree(tree, query_ids, points[:30], np.full(30, NO_SCORE), 5)
    assert hits.ids.tolist() == [
        [hit[2] for hit in brute_force_top_k(points, n, 5)] for n in range(30)
    ]
    assert hits.n_scored < 0.05 * 30 * 20_000
    thresholded_hits = search_tree(tree, query_ids, points[:30], hits.scores[:, -1], 5)
    assert thresholded_hits.ids.tolist() == hits.ids.tolist()
    assert thresholded_hits.n_scored < hits.n_scored


def test_scores_are_exact_beyond_double_precision():
    points = np.array([[2**31 + 1, 1], [2**31 + 1, 2], [2**31 + 1, 3]])
    tree = build_tree(np.arange(3), points, leaf_size=2)
    hits = search_tree(tree, np.array([0]), points[:1], np.array([NO_SCORE]), 3)
    assert hits.scores.tolist() == [
        [(2**31 + 1) ** 2 + 3, (2**31 + 1) ** 2 + 2, NO_SCORE]
    ]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [
        (0, [1.0, -0.01]),
        (1, [2.0]),
        (1, [2.0]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    rows += [(None, [5.0, 5.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), ["vector", "shard", "score"]
    )
    vectors = quantize_embeddings(embeddings_df, scale=10)
    hits_df = search(
        build_index(vectors), vectors.filter("vec_id IN (0, 10, 11)"), k=10
    )
    assert_rows(hits_df, [(0, 1, 1, 200), (0, 2, 2, 0), (0, 3, 3, -10)])


def test_empty_input_returns_no_hits_and_zero_k_raises(spark):
    vectors = quantize_embeddings(make_embeddings_df(spark, []), scale=1)
    index = build_index(vectors)
    assert search(index, vectors, k=3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        search(index, vectors, k=0)


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, sample_dir):
    hits_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_corpus_sql(hits_df, queries.NEAREST_VECTORS_SQL, sample_dir)
