"""Exact token counts using a two-tier lookup of pre-token lengths instead of encoding the corpus.

A tokenizer splits a text into pre-tokens and encodes each independently, so a text's token count
is the sum over its pre-tokens. Each task splits its texts and looks up the pre-tokens, first in a
broadcast table of frequent pre-tokens, then in a per-worker cache. Only misses in both tiers are
tokenized. There is no shuffle, and both tiers have a fixed size. Their contents affect
performance only, never the counts.

Texts are split only at guaranteed pre-token boundaries: before whitespace, and between an ASCII
letter and sentence punctuation. A lookup key may therefore span several pre-tokens. Keys are
identified by a 64-bit hash.

Edge cases: null or empty text has zero bytes and zero tokens. Long texts are never truncated.
Special tokens such as ``<|endoftext|>`` count as one token each. Duplicate rows are each counted,
and empty input gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten;
all other columns are preserved.
"""

import os
from collections.abc import Iterable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import make_valid_utf8, octet_length, struct
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    is_in,
    is_space,
    hash_spans,
    to_string_array,
    segment_sums,
    to_utf8_bytes,
)
from tickloom.llm.batches import map_texts
from tickloom.llm.frames import text_or_empty, with_struct_fields

# At 12 bytes per slot, the broadcast table uses 6 MB and each worker's cache uses 50 MB.
TABLE_SLOTS = 1 << 19
CACHE_SLOTS = 1 << 22
# Characters to sample per partition, and the number of evenly spaced partitions to sample.
# A pre-token is frequent if it occurs at least twice in a partition's sample.
SCOUTED_CHARS = 4 << 20
SCOUTED_SPLITS = 8

_SENTENCE_MARKS = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
# Synthetic text covering every boundary type, used to check that token counts are additive.
_PROBE = "It's one, two:\n\n  three.\r\nWhy?\tOf the U.S.\u00a0 example.com; 12 345!  end. \n"


class LengthTable:
    """A direct-mapped hash table from pre-token hashes to token counts."""

    def __init__(self, n_slots: int) -> None:
        self._slots = np.zeros(n_slots, [("hash", np.uint64), ("length", np.int32)])

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the stored length for each hash, or -1 on a miss."""
        entries = self._slots.take(self._places(hashes))
        return np.where(entries["hash"] == hashes, entries["length"], -1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store lengths, overwriting old entries. If new hashes share a slot, keep the first."""
        slot_indices, first_indices = np.unique(self._places(hashes), return_index=True)
        self._slots["hash"][slot_indices] = hashes[first_indices]
        self._slots["length"][slot_indices] = lengths[first_indices]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * len(self._slots)) >> 32).view(np.int64)


class TokenCounter:
    """Counts tokens per text using the frequent pre-token table and a local cache."""

    def __init__(
        self, tokenizer_json: str, frequent_table: LengthTable, cache_slots: int
    ) -> None:
        self._definition = tokenizer_json
        self._frequent = frequent_table
        self._cache_slots = cache_slots

    @cached_property
    def _cache(self) -> LengthTable:
        return LengthTable(self._cache_slots)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task gets one core, but by default the library starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_bytes(texts)
        offsets = _pre_token_bounds(data, text_offsets)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        lengths = self._frequent.get(hashes)
        table_misses = np.flatnonzero(lengths < 0)
        lengths[table_misses] = self._cache.get(hashes[table_misses])
        misses = table_misses[lengths[table_misses] < 0]
        new_hashes, first, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_lengths = _encoded_lengths(
            self._tokenizer, to_string_array(data, offsets).take(misses[first])
        )
        self._cache.put(new_hashes, new_lengths)
        lengths[misses] = new_lengths[inverse]
        return pa.array(segment_sums(lengths, np.searchsorted(offsets, text_offsets)))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_slots: int = TABLE_SLOTS,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed from ``text``.

    ``tokenizer_file`` is the local path to a ``tokenizers`` JSON file on the driver. No BOS or
    EOS tokens are added, and truncation and padding are disabled.
    Raises ``ValueError`` if the tokenizer produces tokens that cross word boundaries.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([" ".join([*added_tokens, _PROBE])])
    if _encoded_lengths(tokenizer, _pre_tokens(probe)).sum() != _encoded_lengths(
        tokenizer, probe
    ):
        raise ValueError(f"{tokenizer_file} does not encode each pre-token on its own")

    pre_tokens = _sample_frequent_pre_tokens(docs, table_slots // 4)
    data, offsets = to_utf8_bytes(pre_tokens)
    frequent_table = LengthTable(table_slots)
    frequent_table.put(
        hash_spans(data, offsets[:-1], offsets[1:]),
        _encoded_lengths(tokenizer, pre_tokens),
    )
    n_tokens = map_texts(
        docs, TokenCounter(tokenizer_json, frequent_table, cache_slots), "long"
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(
    tokenizer: Tokenizer, texts: pa.Array, at_once: int = 4096
) -> np.ndarray:
    lengths = []
    for start in range(0, len(texts), at_once):
        batch = texts[start : start + at_once].to_pylist()
        lengths.extend(
            map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        )
    return np.array(lengths, np.int32)


def _pre_token_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pre-token boundaries, including the text boundaries."""
    space, lowercased = is_space(data), data | 0x20
    letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    maybe_space = space.copy()
    maybe_space[1:] |= (data[1:] >= 0x80) & is_in(data[:-1], _WIDE_SPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space[1:] & ~maybe_space[:-1]) | (
        is_in(data[1:], _SENTENCE_MARKS) & letter[:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pre_tokens(texts: pa.Array) -> pa.Array:
    data, text_offsets = to_utf8_bytes(texts)
    return to_string_array(data, _pre_token_bounds(data, text_offsets))


def _sample_frequent_pre_tokens(docs: DataFrame, n_wanted: int) -> pa.Array:
    """Return up to ``n_wanted`` sampled pre-tokens in descending order of frequency.

    Uses the RDD API, the only way to run a job on selected partitions and avoid a second full scan.
    """
    texts = docs.select(make_valid_utf8(text_or_empty())).rdd
    n_partitions = texts.getNumPartitions()
    n_sampled = min(n_partitions, SCOUTED_SPLITS)
    partition_ids = [i * n_partitions // n_sampled for i in range(n_sampled)]
    partial_counts = texts.context.runJob(
        texts, partial(_sample_partition, n_wanted), partition_ids
    )
    if not partial_counts:
        return pa.array([], pa.string())
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("values")
        .aggregate([("counts", "sum")])
    )
    return totals.sort_by([("counts_sum", "descending")])["values"].combine_chunks()[
        :n_wanted
    ]


def _sample_partition(n_wanted: int, rows: Iterable[Row]) -> list[pa.Table]:
    """Return ``values`` and ``counts`` for the top short pre-tokens in a partition's first rows."""
    texts, n_chars = [], 0
    for (text,) in rows:
        texts.append(text)
        n_chars += len(text) + 1
        if n_chars >= SCOUTED_CHARS:
            break
    counts = pa.Table.from_struct_array(
        _pre_tokens(pa.array(texts, pa.string())).value_counts()
    )
    frequent = counts.filter(
        (pc.field("counts") > 1) & (pc.binary_length(pc.field("values")) <= 32)
    )
    return [
        frequent.take(pc.sort_indices(frequent, [("counts", "descending")])[:n_wanted])
    ]
