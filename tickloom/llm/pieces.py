"""SentencePiece encoding and decoding using shared-prefix Viterbi segmentation.

Each task processes a few megabytes of text at a time: it normalises the text, splits it into
words, and segments each distinct word once, in sorted order (:mod:`tickloom.llm.viterbi`). No
shuffle is required. The ``sentencepiece`` library loads the model and normalises the texts. Token
ids are computed here and match the library's for both BPE and unigram models.

Edge cases: null or empty text encodes to no ids, and a null or empty id list decodes to an empty
string. Text is never truncated. Duplicate rows are preserved, and empty input gives empty output.
Ties between merges go to the leftmost. Null or out-of-vocabulary ids decode as the unknown piece,
and invalid UTF-8 decodes to U+FFFD. Output columns overwrite existing columns of the same name;
all other columns are preserved.
"""

import itertools
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from tickloom.llm.arrays import to_string_array, to_utf8_bytes
from tickloom.llm.batches import (
    to_list_array,
    map_texts,
    broadcast_per_worker,
    to_struct_array,
)
from tickloom.llm.frames import with_struct_fields
from tickloom.llm.viterbi import Segmenter

# Larger slices reuse more work across repeated words and shared prefixes. A worker needs roughly
# 20 times the slice size in memory.
SLICE_BYTES = 2 << 20
# SentencePiece's whitespace marker. Replaced internally with a plain space, which is one byte.
SPACE_MARKER = "▁"
# Number of leading pieces to validate against the library. Models list special pieces first.
_N_PROBED_PIECES = 1000


class _Vocabulary:
    """Encoding and decoding lookup tables built from a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.ids, self.byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self.ids[piece] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        space_prefixed = next(piece for piece in self.ids if piece.startswith(" "))
        self.drops_first_space = (
            processor.decode([self.ids[space_prefixed]]) != space_prefixed
        )
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.segmenter = Segmenter(scores, by_merges=not self._is_unigram())

        # Never split two bytes that belong to the same character or are adjacent in any piece.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self.ids for pair in itertools.pairwise(piece.encode())
        }:
            self.joined[pair] = True

    def _is_unigram(self) -> bool:
        """Detect a unigram model by its n-best support; the library does not expose the type."""
        try:
            return bool(self.library.nbest_encode("a", nbest_size=2))
        except (RuntimeError, ValueError):
            return False

    def unknown_ids(self, character: str) -> list[int]:
        """Return the byte-fallback ids, or the unknown id, for an out-of-vocabulary character."""
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in character.encode()]
        return [self.library.unk_id()]


class Codec:
    """SentencePiece encoder and decoder for Arrow arrays. Lookup tables are built lazily."""

    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        vocabulary = self._vocabulary
        normalized = [
            vocabulary.library.normalize(t).replace(SPACE_MARKER, " ")
            for t in texts.to_pylist()
        ]
        data, offsets = to_utf8_bytes(pa.array(normalized, pa.large_string()))
        # Split at boundaries no piece can span: before each space and around most punctuation.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_string_array(data, word_offsets).dictionary_encode()
        sort_order = pc.sort_indices(words.dictionary)
        sorted_encodings = self._encode_words(
            words.dictionary.take(sort_order).to_pylist()
        )
        encoded = sorted_encodings.take(pc.sort_indices(sort_order)).take(words.indices)
        ids = encoded.values
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return (
            to_list_array(ids, id_offsets)
            if vocabulary.byte_ids
            else self._fused(ids, id_offsets)
        )

    def _encode_words(self, sorted_words: list[str]) -> pa.ListArray:
        vocabulary = self._vocabulary
        piece_to_id = vocabulary.ids
        ids = []
        offsets = [0]
        for pieces in vocabulary.segmenter.segment(sorted_words):
            for piece in pieces:
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                else:
                    ids.extend(vocabulary.unknown_ids(piece))
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _fused(self, ids: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text, for models without byte fallback."""
        is_unknown = ids.to_numpy() == self._vocabulary.library.unk_id()
        drop_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return to_list_array(
            np.delete(ids.to_numpy(), drop_indices),
            offsets - np.searchsorted(drop_indices, offsets),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        vocabulary = self._vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(vocabulary.surfaces))
        surfaces = vocabulary.surfaces.take(
            np.where(is_valid, ids, vocabulary.library.unk_id())
        )
        offsets = id_lists.offsets.to_numpy()
        texts = pc.binary_join(to_list_array(surfaces, offsets - offsets[0]), b"")
        if not vocabulary.drops_first_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text and flag whether it round-trips losslessly."""
        ids = self.encode(texts)
        return to_struct_array(
            token_ids=ids, lossless=pc.equal(self.decode(ids), texts.cast(pa.binary()))
        )

    def agrees_with_library(self) -> bool:
        """Return whether encoding the first vocabulary pieces as text matches the library's ids."""
        probes = list(itertools.islice(self._vocabulary.ids, _N_PROBED_PIECES))
        expected_ids = self._vocabulary.library.encode(probes, num_threads=1)
        return self.encode(pa.array(probes)).to_pylist() == expected_ids


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``text`` and add ``token_ids``, a ``lossless`` round-trip flag and ``n_tokens``.

    ``model_file`` is a local path on the driver. No BOS or EOS ids are added. Decoding does not
    undo the model's normalisation, and turns U+2581 into a space. Raises ``ValueError`` if the
    model has user-defined pieces that override the segmentation.
    """
    model = Path(model_file).read_bytes()
    if not Codec(model).agrees_with_library():
        raise ValueError(f"{model_file} has pieces that its scores do not account for")
    schema = "token_ids array<int>, lossless boolean"
    encoded = map_texts(
        docs, Codec(model).encode_checked, schema, slice_bytes=SLICE_BYTES
    )
    return with_struct_fields(docs, encoded).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column."""
    get_codec = broadcast_per_worker(
        df.sparkSession, Codec(Path(model_file).read_bytes())
    )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec().decode, batches)

    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return df.withColumn("text", make_valid_utf8(decode(ids).cast("string")))
