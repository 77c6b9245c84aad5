"""CRF inference is exact and the model detects unseen insults. All test insults are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, inline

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
from tickloom.llm import crf, queries
from tickloom.llm.crf import Tokens, fit_tagger, forward_backward
from tickloom.llm.frames import load
from tickloom.llm.markers import label_words
from tickloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(n_texts):
    """Yield (text, label) pairs; every fourth has three insults (shared stem, random suffixes)."""
    rng = random.Random(8)
    for n in range(n_texts):
        words = generate_words(rng, 60) + [
            f"zorg{suffix}" for suffix in generate_words(rng, 3 * (n % 4 == 0))
        ]
        yield " ".join(rng.sample(words, len(words))), int(n % 4 == 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(200), strict=True)
    return fit_toxicity(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, enumerate(labels))
    )


@pytest.mark.parametrize("linked", ["0", "01", "011", "0110111", "01111111000"])
def test_forward_backward_matches_brute_force_enumeration(linked):
    linked = np.array([bit == "1" for bit in linked])
    scores = np.random.default_rng(0).normal(0, 3, len(linked))
    coupling = 1.7
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(linked))))
    n_pairs = (tag_sequences[:, :-1] * tag_sequences[:, 1:]) @ linked[1:]
    weights = np.exp(tag_sequences @ scores + coupling * n_pairs)
    marginals, expected_pairs, log_partition = forward_backward(
        scores, coupling, linked
    )
    np.testing.assert_allclose(marginals, weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ n_pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_gradient_matches_finite_differences(monkeypatch):
    def check_gradient(objective, start, max_steps):
        point, direction = np.random.default_rng(1).normal(0, 0.3, (2, len(start)))
        point[0] = direction[0] = 0
        loss_plus, loss_minus = (
            objective(point + step * direction)[0] for step in (1e-5, -1e-5)
        )
        assert (loss_plus - loss_minus) / 2e-5 == pytest.approx(
            objective(point)[1] @ direction, abs=1e-4
        )
        return start

    monkeypatch.setattr(crf, "minimize", check_gradient)
    tokens = Tokens(pa.array(["you utter zorg", "", "zorg you"]))
    fit_tagger(tokens, np.array([0, 1, 1, 1, 0], bool))


def test_learns_context_dependent_toxicity_from_annotated_spans(spark):
    docs = documents(spark, ["empty the trash", "you are trash"] * 30)
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    spans = labels.filter("toxic = 1").selectExpr("doc_id", "8 AS start", "13 AS end")
    unseen_docs = documents(spark, ["they are trash", "mind the trash"])
    scored_df = score_toxicity(unseen_docs, fit_toxicity(docs, labels, spans))
    assert_rows(
        scored_df.select("doc_id", inline("toxic_spans")).drop("peak"), [(0, 9, 14)]
    )


def test_near_duplicates_of_toxic_text_do_not_mislabel_benign_words():
    texts, labels = map(list, zip(*make_labelled_texts(200), strict=True))
    near_duplicates = [f"{texts[0]} copy{n}" for n in range(50)]
    _, word_labels = label_words(
        pa.array(texts + near_duplicates), np.array(labels + [1] * 50, bool)
    )
    assert word_labels.sum() == 3 * sum(labels)


def test_spans_are_code_point_offsets_of_unseen_insults(spark, model):
    texts = [
        "😀 péba ZORGxyz, zorgq! dilo zorgw",
        "zorgy baba",
        f"{make_long_text()} zorgx",
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    span_texts = [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(
            texts, collect_column(scored_df, "toxic_spans"), strict=True
        )
    ]
    assert span_texts == [["ZORGxyz, zorgq", "zorgw"], ["zorgy"], ["zorgx"]]


def test_scores_are_independent_of_row_position(spark, model):
    scored_df = score_toxicity(
        documents(spark, ["baba zorga dilo péba mu"] * 200), model
    )
    assert len(set(collect_column(scored_df, "toxicity"))) == 1


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    texts = [
        "zorga baba zorgo zorgu",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_long_text(),
    ]
    docs = with_conflicting_columns(documents(spark, texts), ["toxicity"])
    assert_rows(
        drop_toxic(docs, model).drop("text"),
        [(n, "mine") for n in range(1, len(texts))],
    )
    assert all(
        0 <= score <= 1
        for score in collect_column(score_toxicity(docs, model), "toxicity")
    )
    assert collect_column(
        score_toxicity(documents(spark, [None]), model), "toxic_spans"
    ) == [[]]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["a", "b"], [1, None]), (["", None, " ", "!"], [1, 0, 0, 0])],
    ids=["no rows", "one label", "no words"],
)
def test_model_fitted_on_degenerate_data_drops_no_documents(spark, texts, labels):
    docs = documents(spark, texts)
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, enumerate(labels)))
    assert drop_toxic(docs, model).count() == len(texts)


def test_held_out_predictions_agree_with_sample_labels(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    assert scored_df.join(
        queries.training_labels(spark, sample_dir), "doc_id"
    ).isEmpty()
    labelled_df = scored_df.join(load(spark, sample_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8
    assert positive_rate_by_label[0] < 0.03
