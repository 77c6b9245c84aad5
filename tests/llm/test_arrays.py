"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import arrays
from tickloom.llm.batches import iter_slices
from tickloom.llm.fitting import minimize

TEXTS = st.lists(st.text("ab\x00é😀 \t\n", max_size=40), min_size=1, max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = arrays.to_utf8_bytes(
        arrays.append_newline(pa.array(["skipped", *texts])[1:])
    )
    words = arrays.find_words(~arrays.is_space(data), offsets)
    expected = [re.findall(r"[^ \t\n]+", text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = arrays.hash_spans(data, words.starts, words.ends).tolist()
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(hashes, all_words, strict=True)))
        == len(set(hashes))
        == len(set(all_words))
    )


def test_long_span_hashes_depend_on_chunk_order():
    texts = [
        "aaaaaaaabbbbbbbbcccccccc",
        "aaaaaaaaccccccccbbbbbbbb",
        "bbbbbbbbaaaaaaaacccccccc",
    ]
    data, offsets = arrays.to_utf8_bytes(pa.array(texts))
    assert len(set(arrays.hash_spans(data, offsets[:-1], offsets[1:]))) == 3


def test_windows_do_not_cross_sequence_boundaries():
    values = arrays.mix64(np.array([1, 2, 3, 9, 1, 2]))
    hashes, offsets = arrays.hash_windows(values, np.array([0, 3, 3, 4, 6]), 2)
    assert offsets.tolist() == [0, 2, 2, 2, 3]
    assert hashes[0] == hashes[2] != hashes[1]


@given(TEXTS)
@settings(deadline=None)
def test_slices_are_size_bounded_and_preserve_all_texts(texts):
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 16)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[:-1]).encode()) <= 16 for chunk in chunks)


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    np.testing.assert_allclose(
        minimize(loss_and_gradient, np.zeros(3), 50), optimum, atol=1e-3
    )
