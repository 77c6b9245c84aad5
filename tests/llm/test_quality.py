"""Test the quality metrics against plain Python counts and the classifier on held-out text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    make_long_text,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df
from tickloom.llm import queries
from tickloom.llm.fitting import SampleLimits, sample_labelled_docs
from tickloom.llm.frames import load
from tickloom.llm.quality import drop_low_quality, fit_quality, judge_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    fails_rules = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        fails_rules,
    )


def test_falls_back_to_heuristic_rules_without_usable_labels(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aAé#>  \n\n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    distinct = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct,
        distinct[1:],
        distinct[25:] + ["x"] * 25,
        distinct[26:] + ["x"] * 26,
    ]
    texts += [
        *map(" ".join, boundary_cases),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_long_text(),
    ]
    docs = documents(spark, texts)
    scored_df = judge_quality(
        docs, fit_quality(docs, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, None)]))
    )
    expected = [
        (n, *(m := compute_expected_metrics(text or "")), not m[-1])
        for n, text in enumerate(texts)
    ]
    assert_rows(scored_df.drop("text", "probability"), expected)
    assert collect_column(scored_df, "kept")[200:204] == [True, False, True, False]


def test_classifier_drops_low_quality_docs_despite_column_collisions(spark):
    rng = random.Random(7)

    def make_text(n):
        words = generate_words(rng, 80)
        repeated = [word for word in words for _ in range(2)]
        return [
            " ".join(words),
            " ~~ ".join(words),
            " ".join(words),
            " ".join(repeated),
        ][n % 4]

    docs = with_conflicting_columns(
        documents(spark, map(make_text, range(200))), ["kept", "_fields_0"]
    )
    model = fit_quality(
        docs, make_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(100)])
    )
    filtered_df = drop_low_quality(docs, model).drop("text")
    assert_rows(filtered_df, [(n, "mine", "mine") for n in range(0, 200, 2)])
    assert collect_column(judge_quality(docs, model), "kept") == [True, False] * 100


def test_empty_input_yields_empty_output(spark):
    docs = documents(spark, [])
    assert judge_quality(
        docs, fit_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    ).isEmpty()


def test_training_sample_respects_limits_and_preserves_class_priors(spark):
    docs = documents(spark, ["x" * 10] * 99 + ["too long" * 100])
    rows = [(n, int(n >= 90)) for n in range(100)] + [
        (5, 0),
        (None, 1),
        (500, 1),
        (6, 7),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, rows)
    sample = sample_labelled_docs(
        docs.union(docs), labels_df, "quality", SampleLimits(30, 250)
    )
    assert sample.texts.to_pylist() == ["x" * 10] * 25
    assert sample.labels.sum() == 9
    assert sample.weights[sample.labels].sum() == pytest.approx(10)
    assert sample.weights.sum() == pytest.approx(100)


def test_held_out_predictions_match_labels(spark, sample_dir):
    labels_df = load(spark, sample_dir, "labels").exceptAll(
        queries.training_labels(spark, sample_dir)
    )
    scored_df = queries.quality_filter_results(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    is_correct = col("kept") == ((col("quality") == 1) & ~col("base_failed"))
    squared_error = (col("probability") - col("quality")) ** 2
    accuracy, brier_score = scored_df.agg(
        avg(is_correct.cast("int")), avg(squared_error)
    ).first()
    assert accuracy > 0.97
    assert brier_score < 0.02
