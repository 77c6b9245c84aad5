"""Test that source mixing reaches each target through full epochs, then weighted sampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tests.compare import assert_rows, assert_same_table
from tests.llm.corpus import make_long_text, with_conflicting_columns
from tests.rows import make_df
from tickloom.llm import mixing, queries
from tickloom.llm.mixing import Recipe, mix_sources, plan_mix
from tickloom.operators import joins

SCHEMA = "doc_id bigint, source string, text string"


def test_unused_budget_of_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"Z": 10, "a": 100, "é": 50, None: 140}
    rows = [(n, source, "word") for source, size in sizes.items() for n in range(size)]
    plan_df = plan_mix(make_df(spark, SCHEMA, rows), Recipe())
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    # Splitting 450 words 3:1:2:3 caps Z at 20, then é at 100; the remaining 330 are split 1:3.
    expected = [("Z", 10, 20, 20, 2, 2), ("é", 50, 100, 100, 2, 2)]
    assert_rows(
        totals_df,
        [*expected, ("a", 100, 82.5, 82, 0, 1), (None, 140, 247.5, 247, 1, 2)],
    )


def test_two_level_sort_selects_same_rows_as_full_sort(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaaabc"), "w " * rng.randrange(40)) for n in range(3_000)]
    docs = make_df(spark, SCHEMA, rows)
    config = Recipe({"a": 5, "b": 2, "c": 0.1}, 0.9, seed=7)
    plan_df = plan_mix(docs, config)
    keyed_pdf = plan_df.join(
        docs.select("doc_id", mixing._sampling_key(7, None).alias("key")), "doc_id"
    ).toPandas()
    for _, group in keyed_pdf.sort_values("key").groupby("source"):
        epochs, remainder = divmod(group.target.iloc[0], group.source_size.iloc[0])
        has_extra_copy = group["size"].cumsum() - group["size"] / 2 < remainder
        assert (
            group.taken.tolist() == ((epochs + has_extra_copy) * group["size"]).tolist()
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_table(
        plan_mix(docs.repartition(5), config).toArrow(), plan_df.toArrow()
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a' AS source", "'word' AS text"
    )
    quality = array(*map(lit, [1.0, 3.0, None, float("nan")]))[col("doc_id") % 4]
    sampled_ids = (
        mix_sources(docs, Recipe(budget=0.025), quality=quality)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    counts = np.bincount(sampled_ids % 4, minlength=4)
    assert counts[:2].sum() == 1_000 == len(sampled_ids)
    assert counts[1] / counts[0] == pytest.approx(3, rel=0.2)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "x"),
        (3, "a", "y z"),
        (3, "a", "y z"),
    ]
    rows += [(4, None, make_long_text()), (5, "unwanted", "x")]
    extra_cols = ["size", "key", "quota", "_QUOTA_0", "_copy_0", "a.b"]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows), extra_cols)
    mixed_df = mix_sources(docs, Recipe({"a": 1, None: 1}, budget=5))
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df, [(*row, *["mine"] * len(extra_cols)) for row in rows[:-1]] * 2
    )


def test_empty_input_or_blank_text_yields_empty_mix(spark):
    assert mix_sources(make_df(spark, SCHEMA, []), Recipe()).isEmpty()
    plan_df = plan_mix(make_df(spark, SCHEMA, [(1, "a", " ")]), Recipe())
    assert_rows(plan_df, [(1, 0, 0, 0.0, 0, "a", 0)])


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": {"a": -1}}, {"budget": -1}]
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError, match="recipe"):
        Recipe(**settings)


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    plan_pdf = queries.source_mix(spark, sample_dir).toPandas()
    sources = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
