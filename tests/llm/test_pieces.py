"""Test that shared-prefix Viterbi encoding matches SentencePiece and that decoding round-trips."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    run_corpus_sql,
    documents,
    make_long_text,
    with_conflicting_columns,
)
from tickloom.llm import queries, viterbi
from tickloom.llm.pieces import Codec, decode_pieces, encode_pieces
from tickloom.llm.viterbi import Segmenter

FRAGMENTS = [*" \n\t.=-▁aeé漢😀7", "   ", "the", "ing", "tion", "====", "re", "s"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Path(path).read_bytes())


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=300)
def test_bpe_encode_and_decode_match_sentencepiece(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts, num_threads=1)
    decoded = [text.decode() for text in codec.decode(encoded).to_pylist()]
    assert decoded == [library.decode(token_ids) for token_ids in encoded.to_pylist()]


def build_unigram_model(scores):
    """Serialize a synthetic SentencePiece model: ``<unk>``, then the pieces in ``scores``."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + b"\x18" + piece_type
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    normal_pieces = (
        serialize_piece(text, score, b"\x01") for text, score in scores.items()
    )
    return (
        serialize_piece("<unk>", 0, b"\x02")
        + b"".join(normal_pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(9)
    pieces = "▁ a b c ab bc ca abc cab ▁a ▁ab ▁c abca".split()
    model = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(25))) for _ in range(500)]
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert Codec(model).encode(pa.array(texts)).to_pylist() == expected


def test_shared_prefix_is_scored_once(monkeypatch):
    monkeypatch.setattr(viterbi, "MEMO_ENTRIES", 0)
    calls, original_move = [], Segmenter._move
    monkeypatch.setattr(
        Segmenter,
        "_move",
        lambda self, suffix: calls.append(suffix) or original_move(self, suffix),
    )
    segmenter = Segmenter(
        {"a": -2, "b": -2, "c": -2, "ab": -3, "bc": -1}, by_merges=False
    )
    assert list(segmenter.segment(["ab", "abc", "abd"])) == [
        ["ab"],
        ["a", "bc"],
        ["ab", "d"],
    ]
    assert "".join(text[-1] for text in calls) == "abcd"


def test_edge_case_texts_round_trip(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_long_text()]
    docs = with_conflicting_columns(documents(spark, texts), ["token_ids", "_fields_0"])
    encoded_df = encode_pieces(docs, path)
    expected_texts = [text or "" for text in texts]
    columns = encoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert columns["token_ids"] == library.encode(expected_texts, num_threads=1)
    assert all(columns["lossless"]) and set(columns["_fields_0"]) == {"mine"}
    assert collect_column(decode_pieces(encoded_df, path), "text") == expected_texts
    assert collect_column(
        encode_pieces(documents(spark, ["a▁b"]), path), "lossless"
    ) == [False]
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()


def test_decodes_null_special_and_invalid_token_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [word_id, lead_byte_id],
    ]
    df = spark.createDataFrame(pa.table({"doc_id": range(5), "token_ids": id_lists}))
    assert collect_column(decode_pieces(df, path), "text") == [
        "",
        "",
        "the",
        "the" + " ⁇ " * 3,
        "the�",
    ]


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, library):
    texts = run_corpus_sql("SELECT text FROM documents ORDER BY doc_id", sample_dir)[
        "text"
    ].to_pylist()
    encoded = (
        queries.piece_ids(spark, sample_dir).toArrow().sort_by("doc_id").to_pydict()
    )
    assert encoded["token_ids"] == library.encode(texts, num_threads=1)
    assert all(encoded["lossless"])
