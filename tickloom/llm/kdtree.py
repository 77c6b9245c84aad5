"""A KD-tree for batched maximum inner product search over integer vectors."""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max


class KDTree(NamedTuple):
    """A complete binary tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    Attributes:
        ids, points: The vectors, ordered so that each node covers a contiguous range.
        boxes: Each node's bounding box: the per-dimension maxima followed by the minima.
    """

    ids: np.ndarray
    points: np.ndarray
    boxes: np.ndarray


class Hits(NamedTuple):
    """The top-k ``ids`` and ``scores``, one row per query, and the number of vectors scored."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def _node_slice(node: int, n_points: int) -> slice:
    depth = node.bit_length() - 1
    position = node - (1 << depth)
    return slice(n_points * position >> depth, n_points * (position + 1) >> depth)


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
) -> KDTree:
    """Split at the median of the widest dimension until no leaf exceeds ``leaf_size`` points."""
    n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
    order = np.arange(len(ids))
    boxes = np.zeros((2 * n_leaves, 2 * points.shape[1]), np.int64)
    for node in range(1, 2 * n_leaves):
        rows = _node_slice(node, len(ids))
        node_points = points[order[rows]]
        maxima = node_points.max(axis=0)
        minima = node_points.min(axis=0)
        boxes[node] = np.concatenate([maxima, minima])
        if node < n_leaves:
            median = _node_slice(2 * node + 1, len(ids)).start - rows.start
            split_dim = np.argmax(maxima.astype(float) - minima)
            order[rows] = order[rows][
                np.argpartition(node_points[:, split_dim], median)
            ]
    return KDTree(ids[order], points[order], boxes)


def search_tree(
    tree: KDTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top ``k`` vectors that meet its minimum score, excluding self-matches.

    Uses best-first branch and bound, where a node's upper bound is the score of the bounding box
    corner furthest along the query. A branch is pruned for a query once that bound is below the
    query's minimum score, which rises to its ``k``-th best score so far. Ties are broken by the
    smaller id, and unfilled slots hold ``NO_SCORE``.
    """
    n_queries = len(queries)
    n_leaves = len(tree.boxes) // 2
    dtype = _select_exact_dtype(queries, tree.boxes[1])
    points, boxes, queries = (
        a.astype(dtype) for a in (tree.points, tree.boxes, queries)
    )
    corner_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    best_ids = np.zeros((n_queries, k), np.int64)
    best_scores = np.full((n_queries, k), NO_SCORE)
    min_scores, n_scored = min_scores.copy(), 0

    heap = [(0, 1, np.arange(n_queries), np.full(n_queries, _GREATEST))]
    while heap:
        _, node, active, upper_bounds = heapq.heappop(heap)
        active = active[upper_bounds >= min_scores[active]]
        if not len(active):
            continue
        if node < n_leaves:
            children = [2 * node, 2 * node + 1]
            child_bounds = _dot_products(boxes[children], corner_weights[active])
            for child, upper_bounds in zip(children, child_bounds, strict=True):
                heapq.heappush(
                    heap, (-int(upper_bounds.max()), child, active, upper_bounds)
                )
            continue
        rows = _node_slice(node, len(points))
        ids = tree.ids[rows]
        scores = _dot_products(queries[active], points[rows])
        n_scored += scores.size
        is_candidate = (scores >= min_scores[active, None]) & (
            ids != query_ids[active, None]
        )
        row, column = np.nonzero(is_candidate)
        _merge_top_k(
            best_ids, best_scores, active[row], ids[column], scores[row, column]
        )
        min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])
    return Hits(best_ids, best_scores, n_scored)


def _select_exact_dtype(queries: np.ndarray, box: np.ndarray) -> type:
    """Use float64 for speed if it represents every sum exactly; otherwise use Python integers."""
    max_abs_score = (
        np.abs(queries, dtype=float).sum(axis=1).max() * np.abs(box, dtype=float).max()
    )
    return float if max_abs_score < 2.0**52 else object


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(NO_SCORE + 1, _GREATEST)
    return products.astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new hits into each query's sorted top-k results, in place."""
    k = best_ids.shape[1]
    updated_rows = np.sort(np.unique(query_rows))
    query_rows = np.concatenate([np.repeat(updated_rows, k), query_rows])
    ids = np.concatenate([best_ids[updated_rows].ravel(), ids])
    scores = np.concatenate([best_scores[updated_rows].ravel(), scores])
    order = np.lexsort((ids, ~scores, query_rows))
    top_k = order[
        np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    best_ids[updated_rows], best_scores[updated_rows] = ids[top_k], scores[top_k]
