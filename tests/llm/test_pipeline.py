"""Test the corpus pipeline end to end on sample, edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, make_long_text
from tests.rows import write_table
from tickloom.llm.frames import load, materialize


def test_stages_filter_mix_and_encode_sample_corpus(spark, sample_dir):
    stage_dfs = [load(spark, sample_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, high_quality, non_toxic, deduped, mixed, encoded = (
        df.toPandas() for df in stage_dfs
    )

    labels_sql = "SELECT *, len(regexp_extract_all(text, '\\S+')) AS n FROM labels JOIN documents"
    labels = run_corpus_sql(f"{labels_sql} USING (doc_id)", sample_dir).to_pandas()
    assert not labels.query("quality == 0").doc_id.isin(high_quality.doc_id).any()
    assert (
        labels.query("quality == 1 and n >= 50").doc_id.isin(high_quality.doc_id).mean()
        > 0.99
    )
    passed_quality = labels[labels.doc_id.isin(high_quality.doc_id)]
    assert (
        passed_quality.doc_id.isin(non_toxic.doc_id) == (passed_quality.toxic == 0)
    ).mean() > 0.97

    assert deduped.text.is_unique and not non_toxic.text.is_unique
    assert 0.7 * len(non_toxic) < len(deduped) < non_toxic.text.nunique()
    assert set(mixed.doc_id) < set(deduped.doc_id) < set(non_toxic.doc_id)
    assert set(Counter(mixed.doc_id).values()) == {1, 2}
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id)
    assert encoded.lossless.all()


@pytest.mark.parametrize("has_rows", [False, True])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, has_rows):
    texts = [make_long_text(), make_long_text(), *EDGE_CASE_TEXTS] if has_rows else []
    rows = [(n, text, None, "mine", "mine") for n, text in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, kept string, size string"
    write_table(tmp_path / "documents.parquet", schema, rows + rows[:1])
    label_schema = "doc_id bigint, quality int, toxic int"
    write_table(tmp_path / "labels.parquet", label_schema, [(0, 1, None)])
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {(row.doc_id, row.lossless) for row in encoded_df.collect()} == set(
        [(0, True)] * has_rows
    )
