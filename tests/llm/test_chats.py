"""Test chat formatting and prefix deduplication of snapshots. All chat turns are synthetic."""

import random
import re

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import run_corpus_sql, make_long_text, with_conflicting_columns
from tests.rows import make_df
from tickloom.llm import queries
from tickloom.llm.chats import ChatTemplate, format_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "] ", ";")


def test_drops_prefixes_and_duplicates_but_keeps_branches(spark):
    logs = {
        1: ["hi"],
        2: ["hi", "😀"],
        3: ["hi", "no"],
        4: ["hi", "😀"],
        5: ["😀", "hi"],
    }
    rows = [
        (conv_id, conv_id + 10 * turn_idx, ["user", "assistant"][turn_idx], text)
        for conv_id, texts in logs.items()
        for turn_idx, text in enumerate(texts)
    ]
    chats = {
        row.conv_id: row for row in format_chats(make_df(spark, SCHEMA, rows)).collect()
    }
    assert {conv_id: row.n_copies for conv_id, row in chats.items()} == {
        2: 2,
        3: 1,
        5: 1,
    }
    assert (
        chats[2].text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀<|im_end|>\n"
    )
    assert [chats[2].text[start:end] for start, end in chats[2].loss_spans] == [
        "😀<|im_end|>\n"
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1_024])
def test_maximal_conversations_match_brute_force(spark, turns_per_part):
    rng = random.Random(3)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    logs = [rng.choices(turns, [6, 1, 1], k=rng.randint(1, 7)) for _ in range(300)]
    rows = [
        (n, turn_idx, *turn)
        for n, log in enumerate(logs)
        for turn_idx, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    expected = [
        (
            n,
            part,
            len(log),
            logs.count(log),
            "".join(f"[{r}] {t};" for r, t in part_turns),
        )
        for n, log in enumerate(logs)
        if logs.index(log) == n
        and not any(log == other[: len(log)] != other for other in logs)
        for part, start in enumerate(range(0, len(log), turns_per_part))
        for part_turns in [log[start : start + turns_per_part]]
    ]
    chats_df = format_chats(
        make_df(spark, SCHEMA, rows), PLAIN_TEMPLATE, turns_per_part
    )
    assert_rows(chats_df.drop("loss_spans"), expected)


def test_handles_edge_case_turns_and_empty_input(spark):
    rows = [
        (1, 0, "user", "q"),
        (1, 0, "user", "q"),
        (1, 0, "tool", "t"),
        (1, None, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "user", make_long_text()),
        (3, 0, "", ""),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), ["part", "block", "digest"]
    )
    expected = [
        (1, "[unknown] ;[tool] t;[user] q;"),
        (2, f"[user] {make_long_text()};"),
        (3, "[] ;"),
    ]
    assert_rows(
        format_chats(turns_df, PLAIN_TEMPLATE).select("conv_id", "text"), expected
    )
    assert format_chats(make_df(spark, SCHEMA, [])).isEmpty()


def test_sample_chats_match_sql_without_python_udfs(spark, sample_dir, capsys):
    chats_df = queries.chat_texts(spark, sample_dir)
    chats_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    expected = run_corpus_sql(queries.CHAT_TEXTS_SQL, sample_dir).sort_by("conv_id")
    assert chats_df.toArrow().sort_by("conv_id").to_pylist() == expected.to_pylist()
