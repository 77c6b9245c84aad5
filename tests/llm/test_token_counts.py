"""Token counts match the tokenizers library regardless of length table and cache contents."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    run_corpus_sql,
    documents,
    make_long_text,
    with_conflicting_columns,
)
from tickloom.llm import queries, token_counts
from tickloom.llm.queries import tokenizer_path
from tickloom.llm.token_counts import LengthTable, TokenCounter, count_tokens

FRAGMENTS = [
    *" \n\t\r.,!'aZ7Σ\u0301\u00a0\u2003\u3000\u0085\x1f漢",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(Path(path).read_text(), LengthTable(1), cache_slots=16)


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=300)
def test_splitting_text_preserves_token_counts(counter, library_counts, texts):
    assert counter(pa.array(texts)).to_pylist() == library_counts(texts)


def test_cached_pre_tokens_are_not_reencoded(path, monkeypatch):
    encoded_texts = []
    original_encode = token_counts._encoded_lengths

    def encode_spy(tokenizer, texts):
        encoded_texts.extend(texts.to_pylist())
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(token_counts, "_encoded_lengths", encode_spy)
    token_counter = TokenCounter(
        Path(path).read_text(), LengthTable(1), cache_slots=1 << 16
    )
    token_counter(pa.array(["one two two."]))
    token_counter(pa.array(["one two three."]))
    assert sorted(encoded_texts) == [" three", " two", ".", "one"]


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, path, library_counts, capsys
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_long_text()]
    docs = with_conflicting_columns(
        documents(spark, texts).drop("doc_id"), ["n_tokens", "value"]
    )
    counts_df = count_tokens(docs, path, table_slots=64)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    sizes = [len((text or "").encode()) for text in texts]
    expected = zip(
        texts, library_counts(texts), ["mine"] * len(texts), sizes, strict=True
    )
    assert_rows(counts_df, list(expected))
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "start "}
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="on its own"):
        count_tokens(documents(spark, "a"), str(tmp_path / "changed.json"))


def test_token_counts_match_library_on_sample_data(spark, sample_dir):
    texts = run_corpus_sql("SELECT text FROM documents ORDER BY doc_id", sample_dir)[
        "text"
    ].to_pylist()
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))
    counts_df = queries.token_counts(spark, sample_dir)
    assert collect_column(counts_df, "n_tokens") == expected
    assert collect_column(counts_df, "over_limit") == [n > 2_048 for n in expected]
