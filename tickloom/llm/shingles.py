"""Shingle sets and token-combination signatures for prefix filtering.

Two sets with Jaccard similarity of at least ``t`` share at least a fraction ``t`` of each set's
shingles. Shingles are sorted in a global order, rarest first, and partitioned into *cells*. Each
cell has a combination size ``k``: 1 for rare shingles, 2 or 3 for frequent ones. If another set
contains fewer than ``k`` of a prefix's ``n`` shingles in a cell, it is missing at least
``n - k + 1`` of them. The prefix is extended until missing that many in every cell would rule out
the required overlap. Similar sets therefore share a combination of ``k`` shingles from one cell of
their prefixes, while sets that only share a common phrase rarely do (Wang, Xiao et al., 2016).
"""

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    sizes_to_offsets,
    find_words,
    is_space,
    mix64,
    concat_ranges,
    hash_spans,
    segment_sums,
    append_newline,
    to_utf8_bytes,
    hash_windows,
)

# Document frequency thresholds above which shingles are indexed in pairs and triples, respectively.
CLASS_LIMITS = (32, 1024)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes and the per-text offsets.

    ASCII letters are lowercased. A text with 1 to ``width - 1`` words produces a single shingle.
    """
    data, text_offsets = to_utf8_bytes(append_newline(pc.ascii_lower(texts)))
    starts, ends, word_offsets = find_words(~is_space(data), text_offsets)
    n_words = np.diff(word_offsets)
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(
        hash_spans(data, starts, ends), np.repeat(word_offsets[1:], n_padding), 0
    )
    hashes, offsets = hash_windows(padded, sizes_to_offsets(n_words + n_padding), width)
    hashes = mix64(hashes)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][n_words > 0]] = True
    return hashes[is_first_occurrence], sizes_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


def prefix_signatures(
    shingles: np.ndarray, frequencies: np.ndarray, size: int, threshold: Fraction
) -> np.ndarray:
    """Return signatures such that any two sets meeting ``threshold`` share at least one.

    ``size`` is the size of the full set, and ``shingles`` holds only those that also occur in other
    sets, in global order. The rest are the rarest, so they start the prefix but are not indexed.

    The cell count grows with set size to limit the combinations per shingle. Both sets in a pair
    must use the same count, so it is fixed per power of two and determined by the smaller set.
    """
    min_overlap = math.ceil(threshold * size)
    misses_to_prune = len(shingles) - min_overlap + 1
    if misses_to_prune <= 0:
        return shingles[:0]
    frequency_classes = 1 + np.searchsorted(CLASS_LIMITS, frequencies)
    signatures = []
    for bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_cells = _cells_per_class(1 << bits - 1, threshold)
        combination_sizes = (
            frequency_classes if n_cells else np.ones_like(frequency_classes)
        )
        cell_ids = (shingles % max(n_cells, 1)).view(
            np.int64
        ) + combination_sizes * n_cells
        sort_order = np.argsort(cell_ids, kind="stable")
        rank_in_cell = np.empty_like(cell_ids)
        rank_in_cell[sort_order] = concat_ranges(1, np.bincount(cell_ids))
        prefix_end = np.flatnonzero(rank_in_cell >= combination_sizes)[
            misses_to_prune - 1
        ]
        prefix = sort_order[sort_order <= prefix_end]
        signatures += _combinations(
            shingles[prefix], cell_ids[prefix], combination_sizes[prefix]
        )
    return np.unique(np.concatenate(signatures))


def _cells_per_class(size: int, threshold: Fraction) -> int:
    """Return the number of cells per frequency class.

    This is about half the number of shingles a matching set may be missing, capped so that the
    required prefix is never longer than the set.
    """
    min_overlap = math.ceil(threshold * size)
    uncounted_per_cell = sum(range(len(CLASS_LIMITS) + 1))
    return min((size - min_overlap) // 2 + 1, (min_overlap - 1) // uncounted_per_cell)


def _combinations(
    shingles: np.ndarray, cell_ids: np.ndarray, combination_sizes: np.ndarray
) -> list[np.ndarray]:
    """Hash all shingle combinations of the given size in each cell; ``cell_ids`` must be sorted."""
    cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
    signatures = []
    hashes = shingles
    last_indices = np.arange(len(shingles))
    while len(last_indices):
        is_complete = combination_sizes[last_indices] == len(signatures) + 1
        signatures.append(hashes[is_complete])
        n_extensions = np.where(
            is_complete, 0, cell_ends[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = np.repeat(mix64(hashes), n_extensions) + shingles[last_indices]
    return signatures
