"""Incremental merges match a full rebuild despite out-of-order loads, replays and interruptions."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopped_at_record
from tests.rows import epoch_to_datetime, make_df, count_rows_written
from tickloom.jobs.backfill import PriceBackfill
from tickloom.jobs.history import PriceHistory
from tickloom.jobs.incremental import (
    MinutePrices,
    RateHistory,
    SeriesHistory,
    TradeArchive,
)
from tickloom.plans import upkeep
from tickloom.sources.tables import load, read_landed_tables

MINUTE_PRICES_SQL = (
    f"SELECT * EXCLUDE (merge_action) FROM ({upkeep.MINUTE_PRICE_UPSERT_SQL})"
)


@pytest.mark.parametrize(
    ("store", "table", "newer", "statement"),
    [
        (
            TradeArchive,
            "trades",
            "loaded_on > '2018-03-03'",
            upkeep.TRADE_ARCHIVE_DEDUP_SQL,
        ),
        (TradeArchive, "trades", "currency = 'USD'", upkeep.TRADE_ARCHIVE_DEDUP_SQL),
        (
            SeriesHistory,
            "series_payloads",
            "fetch_id > 90",
            upkeep.SERIES_REFETCH_MERGE_SQL,
        ),
        (
            RateHistory,
            "fx_documents",
            "document_id > 50",
            upkeep.RATE_HISTORY_MERGE_SQL,
        ),
    ],
    ids=["trades", "one currency of each load", "series", "rates"],
)
def test_merge_handles_out_of_order_loads_replays_and_interruptions(
    spark, odd_dir, tmp_path, store, table, newer, statement
):
    source_df = load(spark, odd_dir, table)
    path = str(tmp_path)
    store(spark, path).merge(source_df.filter(newer))
    n_rows_before = store(spark, path).read().count()
    with stopped_at_record():
        store(spark, path).merge(source_df)
    assert store(spark, path).read().count() == n_rows_before > 0
    for _ in range(2):
        store(spark, path).merge(source_df)
        assert_matches_sql(store(spark, path).read(), statement, odd_dir)


def test_rate_merge_recovers_from_failure_between_table_commits(
    spark, odd_dir, tmp_path
):
    documents = load(spark, odd_dir, "fx_documents")
    with stopped_at_record(2):
        RateHistory(spark, str(tmp_path)).merge(documents)
    history = RateHistory(spark, str(tmp_path))
    history.merge(documents)
    assert_matches_sql(history.read(), upkeep.RATE_HISTORY_MERGE_SQL, odd_dir)


@pytest.mark.parametrize("part", ["loaded_on > '2018-03-03'", "venue = 'birch'"])
def test_minute_price_merge_is_idempotent(spark, odd_dir, tmp_path, part):
    trades, quotes = read_landed_tables(spark, odd_dir, "trades", "fx_minutes")
    MinutePrices(spark, str(tmp_path)).merge(trades.filter(part), quotes)
    with stopped_at_record():
        MinutePrices(spark, str(tmp_path)).merge(trades, quotes)
    prices = MinutePrices(spark, str(tmp_path))
    prices.merge(trades, quotes)
    version = prices.table.version
    prices.merge(trades, quotes)
    unchanged_df = prices.read(since_version=version).filter(
        col("merge_action") == "kept"
    )
    assert_matches_sql(unchanged_df.drop("merge_action"), MINUTE_PRICES_SQL, odd_dir)


def test_small_load_writes_only_affected_trades(spark, sample_dir, tmp_path):
    trades = load(spark, sample_dir, "trades")
    archive = TradeArchive(spark, str(tmp_path))
    archive.merge(trades)
    folders_before = archive.table.live_folders()
    n_written = count_rows_written(tmp_path)
    reloaded_df = archive.read().orderBy("trade_id").limit(500).drop("n_copies")
    archive.merge(reloaded_df.withColumn("loaded_on", lit(date(2019, 1, 1))))
    assert set(folders_before) < set(archive.table.live_folders())
    assert count_rows_written(tmp_path) == n_written + 500
    totals = archive.read().agg(count("*"), F.sum("n_copies"), F.max("loaded_on"))
    assert_rows(totals, [(n_written, trades.count() + 500, date(2019, 1, 1))])


@pytest.mark.parametrize("record", [1, 2, 3, 4])
def test_correction_replaces_original_trade_after_failure_at_any_commit(
    spark, tmp_path, record
):
    def make_trade(trade_id, venue, day, price, load_day):
        return (
            trade_id,
            venue,
            "EUR",
            epoch_to_datetime(86_400 * day),
            price,
            1.0,
            date(2000, 1, load_day),
        )

    def merge(*rows):
        quotes = make_df(
            spark, "fx_minutes", [("EURUSD", 86_400 * day, 2.0) for day in (0, 1)]
        )
        PriceHistory(spark, str(tmp_path)).merge(make_df(spark, "trades", rows), quotes)

    initial_trades = [
        make_trade(1, "a", 0, 10.0, 1),
        make_trade(2, "a", 1, 20.0, 1),
        make_trade(3, "a", 4_096, 5.0, 1),
    ]
    correction = make_trade(1, "b", 1, 30.0, 2)
    merge(*initial_trades)
    with stopped_at_record(record):
        merge(*initial_trades, correction)
    # By the third commit the archive already has the correction, so any rerun completes the merge.
    merge(*[correction] * (record < 3))
    expected = [("1970-01-02 00:00", 2, 2, 50.0), ("1981-03-20 00:00", 1, 1, 0.0)]
    assert_rows(PriceHistory(spark, str(tmp_path)).read(), expected)


def test_backfill_skips_finished_dates_and_overwrites_unfinished_dates(
    spark, odd_dir, tmp_path
):
    def list_part_files(trade_date="*"):
        return set((tmp_path / "prices").glob(f"trade_date={trade_date}/part-*"))

    inputs = read_landed_tables(spark, odd_dir, "trades", "fx_minutes")
    with stopped_at_record(2):
        PriceBackfill(spark, str(tmp_path)).run(*inputs, dates_per_step=4)
    backfill = PriceBackfill(spark, str(tmp_path))
    finished_dates = {row.trade_date for row in backfill.finished_dates().collect()}
    assert len(finished_dates) == 4
    assert date(2018, 2, 28) not in finished_dates
    committed_files = list_part_files(min(finished_dates))
    uncommitted_files = list_part_files("2018-02-28")
    assert committed_files and uncommitted_files

    backfill.run(*inputs)
    final_files = list_part_files()
    assert committed_files <= final_files
    assert not uncommitted_files & final_files

    backfill.run(*inputs)
    assert list_part_files() == final_files
    assert_matches_sql(
        backfill.finished_dates(), upkeep.PRICE_BACKFILL_RESUME_SQL, odd_dir
    )
    stored_df = spark.read.parquet(backfill.prices_folder).drop("trade_date")
    assert_matches_sql(stored_df, MINUTE_PRICES_SQL, odd_dir)
