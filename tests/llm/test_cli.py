"""Test CLI argument validation and chaining subcommands through their output tables."""

import pytest

from tests.compare import assert_rows
from tests.rows import write_table
from tickloom.llm.cli import main
from tickloom.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path


def test_chains_count_mix_shard_encode_and_decode(spark, tmp_path):
    rows = [(1, "a", "one two"), (2, "b", "three four"), (3, "c", "five six")]
    path = write_table(
        tmp_path / "in.parquet", "doc_id bigint, source string, text string", rows
    )
    for command, *options in [
        ["count-tokens", tokenizer_path(COUNTING_TOKENIZER)],
        "mix a=2 b=1 --budget 1 --size n_tokens".split(),
        ["shard", "2"],
        ["encode", tokenizer_path(PIECE_MODEL)],
        ["decode", tokenizer_path(PIECE_MODEL)],
    ]:
        main([command, path, path := str(tmp_path / command), *options], spark)
    result_df = spark.read.parquet(path).select("doc_id", "source", "text")
    assert_rows(result_df, [rows[0], rows[0], rows[1]])


@pytest.mark.parametrize("words", ["", "mix docs out a=much", "shard docs out"])
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        main(words.split())
