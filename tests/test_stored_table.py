"""Tests that upserts are atomic, rewrite only affected partitions and are safe to retry."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.compare import assert_rows
from tests.rows import make_df
from tickloom.functions.numbers import floor_div
from tickloom.operators.trades import add_up
from tickloom.sinks import table as table_module
from tickloom.sinks.deliveries import ChangedDeliveryError
from tickloom.sinks.journal import ConcurrentWriteError, Journal
from tickloom.sinks.table import StoredTable, superseded_folders

SCHEMA = "key bigint, n bigint"


def add(rows):
    return add_up(rows, ["key"])


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, floor_div("key", 10)
    )


def test_upsert_rewrites_only_affected_partitions(spark, reopen):
    reopen().upsert(make_df(spark, SCHEMA, [(-1, 1), (1, 1), (2, 1), (11, 1)]), add)
    old_snapshot = reopen()
    reopen().upsert(make_df(spark, SCHEMA, [(2, 5), (21, 5)]), add)
    assert_rows(reopen().read(), [(-1, 1), (1, 1), (2, 6), (11, 1), (21, 5)])
    assert len(set(old_snapshot.live_folders()) - set(reopen().live_folders())) == 1
    assert_rows(old_snapshot.read(), [(-1, 1), (1, 1), (2, 1), (11, 1)])


def test_failed_upsert_leaves_table_unchanged(spark, reopen):
    def failing_merge(rows):
        n_or_error = when(col("key") < 10, col("n")).otherwise(raise_error("disk full"))
        return add(rows).withColumn("n", n_or_error)

    input_df = make_df(spark, SCHEMA, [(1, 1), (11, 1)])
    reopen().upsert(input_df, add)
    with pytest.raises(Exception, match="disk full"):
        reopen().upsert(input_df, failing_merge)
    assert_rows(reopen().read(), [(1, 1), (11, 1)])
    reopen().upsert(input_df, add)
    assert_rows(reopen().read(), [(1, 2), (11, 2)])


@pytest.fixture
def offer(spark, reopen):
    """Return a function that idempotently upserts ``(load, key, n)`` rows into the table."""

    def upsert_rows(*rows):
        input_df = make_df(spark, f"load int, {SCHEMA}", rows)
        reopen().upsert_once(
            input_df, ["load"], lambda new_df: add(new_df.drop("load")), add
        )

    return upsert_rows


def test_upsert_once_skips_duplicate_deliveries(reopen, offer):
    offer((1, 5, 1), (1, 5, 1))
    offer((1, 5, 1), (1, 5, 1), (2, 5, 10))
    offer((2, 5, 10))
    assert_rows(reopen().read(), [(5, 12)])
    assert reopen().version == 2


@pytest.mark.parametrize(
    "changed",
    [[(1, 5, 1)], [(1, 5, 2), (1, 5, 2)], [(1, None, 5), (1, None, 5)]],
    ids=["a part", "other values", "a moved null"],
)
def test_upsert_once_rejects_changed_delivery(reopen, offer, changed):
    offer((1, 5, None), (1, 5, None), (None, 5, 7))
    with pytest.raises(
        ChangedDeliveryError, match=r"{'load': 1} has \d rows and had 2"
    ):
        offer(*changed, (2, 5, 10))
    offer((None, 5, 7), (3, 5, 100))
    assert_rows(reopen().read(), [(5, 107)])


def test_upsert_once_is_idempotent_after_delivery_log_compaction(
    reopen, offer, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PARTITION", 1)
    offer((2, 5, 1))
    offer((1, 5, 10), (2, 5, 1), (3, 5, 100))
    offer((1, 5, 10), (2, 5, 1), (3, 5, 100))
    assert_rows(reopen().read(), [(5, 111)])


def test_appends_are_compacted(spark, reopen, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PARTITION", 2)
    for n in range(4):
        reopen().write(make_df(spark, SCHEMA, [(1, n)]))
    assert_rows(reopen().read(), [(1, n) for n in range(4)])
    assert len(reopen().live_folders()) == 2


def test_appended_changes_are_merged_and_compacted_by_generation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PARTITION", 2)
    folder_counts = []
    for n in range(1, 10):
        table = StoredTable(spark, str(tmp_path), SCHEMA, floor_div("key", 10), add)
        table.write(make_df(spark, SCHEMA, [(1, n)]))
        assert_rows(table.read(), [(1, n * (n + 1) // 2)])
        folder_counts.append(len(table.live_folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]


def test_lists_folders_superseded_by_compaction(spark, reopen, tmp_path):
    reopen().write(make_df(spark, SCHEMA, [(1, 1), (11, 1)]))
    reopen().write(make_df(spark, SCHEMA, [(2, 2)]))
    folders_before = set(reopen().live_folders())
    reopen().compact()
    assert_rows(reopen().read(), [(1, 1), (2, 2), (11, 1)])
    superseded = superseded_folders(spark, str(tmp_path / "a table")).collect()
    unused_folders = folders_before - set(reopen().live_folders())
    assert {row.folder for row in superseded} == {
        f"file:{folder}" for folder in unused_folders
    }
    assert len(superseded) == 2


def test_rejects_concurrent_write(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.write(make_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.write(make_df(spark, SCHEMA, [(2, 2)]))
    assert_rows(reopen().read(), [(1, 1)])


def test_rejects_stream_with_lost_checkpoint(spark, reopen):
    reopen().write(make_df(spark, SCHEMA, []), batch_id=3)
    assert reopen().has_batch(3)
    assert not reopen().has_batch(4)
    with pytest.raises(RuntimeError, match="do not belong together"):
        reopen().has_batch(0)


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == (0, None)
    for version in range(1, 11):
        journal.add(version, {"text": f"é{version}"})
        assert journal.latest() == (version, {"text": f"é{version}"})
