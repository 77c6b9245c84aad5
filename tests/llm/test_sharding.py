"""Sharding balances byte sizes and assigns contiguous slots in key order with a single shuffle."""

import random
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    make_long_text,
    with_conflicting_columns,
)
from tests.rows import make_df
from tickloom.llm import queries, sharding
from tickloom.llm.sharding import assign_shards, write_shards


def collect_in_shard_order(sharded_df):
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous."""
    rows = sharded_df.toPandas().sort_values(["shard", "slot"])
    assert rows.slot.tolist() == rows.groupby("shard").cumcount().tolist()
    return rows


def test_splitter_refinement_balances_shards_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 64)
    rng = random.Random(2)
    ids = [-(2**63), 2**63 - 1, *(n**5 for n in range(-1_000, 1_000))]
    docs = make_df(
        spark, "doc_id bigint, text string", [(n, "é" * rng.randrange(30)) for n in ids]
    )
    rows = collect_in_shard_order(
        assign_shards(docs, 5, col("doc_id"), tolerance=0, piece_bytes=5_000)
    )
    assert rows.doc_id.tolist() == sorted(ids)
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(5))
    assert (sizes - sizes.mean()).abs().max() <= rows["size"].max()


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    texts = (
        ["the same"] * 1_500 + [f"pair {n}" for n in range(1_000)] * 2 + ["long" * 20]
    )
    docs = documents(spark, texts)
    sharded_df = assign_shards(docs, 8)
    rows = collect_in_shard_order(sharded_df)
    shards_per_text = rows.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["the same"]
    sizes = rows.groupby("shard")["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= rows["size"].max()
    assert_same_table(
        assign_shards(docs.repartition(3), 8).toArrow(), sharded_df.toArrow()
    )


def test_assign_shards_shuffles_once(spark, capsys):
    assign_shards(documents(spark, "abcdef"), 2, piece_bytes=10).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text()]),
        (None, "a"),
        (None, "a"),
        (3, "x"),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    sharded_df = assign_shards(
        with_conflicting_columns(docs, ["slot", "_order_0", "_piece_0"]), 24
    )
    assert collect_in_shard_order(sharded_df).shard.between(0, 23).all()
    manifest = write_shards(sharded_df, str(tmp_path / "shards"))
    expected = [(*row, "mine", len((row[1] or "").encode()) + 8) for row in rows]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "text", "_order_0", "size"), expected)
    totals = manifest.agg(F.sum("n_docs"), F.sum("n_bytes"))
    assert_rows(totals, [(len(rows), sum(row[-1] for row in expected))])


def test_handles_empty_input_and_single_shard_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    assert collect_in_shard_order(
        assign_shards(documents(spark, "ab"), 1)
    ).shard.tolist() == [0, 0]
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents(spark, "ab"), 0)


def test_sample_documents_are_balanced_across_24_shards(spark, sample_dir):
    rows = collect_in_shard_order(
        queries.document_shards(spark, sample_dir)
    ).sort_values("doc_id")
    texts = run_corpus_sql("SELECT text FROM documents ORDER BY doc_id", sample_dir)[
        "text"
    ]
    assert rows.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts.to_pylist()
    ]
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24
    assert (sizes - sizes.mean()).abs().max() <= rows["size"].max()
