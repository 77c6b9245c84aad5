"""Vectorized word splitting and hashing for batches of texts, using flat NumPy arrays.

Variable-length segments are stored as a values array and an *offsets* array: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Hashes are 64-bit and deterministic across machines.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Start and end positions of words, with the offsets (``bounds``) that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i], ..., starts[i] + sizes[i] - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words and lines cannot span text boundaries."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return pc.binary_join_element_wise(texts, empty, newline)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of ``texts``, which must not contain nulls."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that occur in ``values``, which should be a small set."""
    return np.logical_or.reduce([data == value for value in values])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find runs of true values in ``word_mask``, which must be false at the end of every text."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length, reading them in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    sizes = ends - starts
    hashes = mix64(read_chunks(starts, sizes)) + sizes.astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = mix64(
        read_chunks(starts[span_ids] + offsets, sizes[span_ids] - offsets)
        ^ mix64(offsets)
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + segment_sums(tail_hashes, sizes_to_offsets(n_tail_chunks), np.uint64)
    )
    return hashes


def hash_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` hashes within a segment; return hashes and offsets."""
    n_starts = max(len(values) - width + 1, 0)
    hashes = np.full(n_starts, width, np.uint64)
    for step in range(width):
        hashes += values[step : step + n_starts]
        hashes *= GOLDEN_GAMMA
    n_partial = np.minimum(np.diff(offsets), width - 1)
    is_full_window = np.ones(len(values), bool)
    is_full_window[concat_ranges(offsets[1:] - n_partial, n_partial)] = False
    return hashes[is_full_window[:n_starts]], sizes_to_offsets(
        np.diff(offsets) - n_partial
    )
