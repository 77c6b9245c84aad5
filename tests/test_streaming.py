"""Test that streaming jobs match single-pass results across micro-batches, restarts and replays.

The malformed trade lines are synthetic.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_sql, assert_rows, assert_same_table
from tests.faults import stopped_at_record
from tests.rows import epoch_to_datetime, count_rows_written, write_lines, write_table
from tickloom.models.features import build_examples
from tickloom.models.linear import fit_linear
from tickloom.models.store import load_model, save_model
from tickloom.plans import streams
from tickloom.sources import ticks
from tickloom.sources.tables import (
    load,
    read_landed_tables,
    stream_landed_table,
    table_path,
)
from tickloom.sources.ticks import stream_tick_lines
from tickloom.streaming.base import OutOfOrderFeedError
from tickloom.streaming.closed import ClosedMinutes, PriceSwings
from tickloom.streaming.market import LiveMarketTable, PriceScoring, TradeConversion
from tickloom.streaming.messages import FeedLanding, SequenceGaps, TradeDedup
from tickloom.streaming.totals import (
    LatestPrices,
    MinuteTotals,
    SlidingVwap,
    TickFileIngest,
)
from tickloom.workspace import run_concurrently


class MicroBatchFeed:
    """Streams a landed table from a folder as three files, one per micro-batch."""

    def __init__(self, spark, data_dir, table, folder, sort_cols=()):
        rows = pq.read_table(table_path(data_dir, table))
        self._rows = (
            rows.sort_by([(col, "ascending") for col in sort_cols])
            if sort_cols
            else rows
        )
        self._folder = folder
        folder.mkdir()
        self.stream = stream_landed_table(spark, str(folder), table, files_per_batch=1)

    def deliver(self, *parts):
        batch_size = self._rows.num_rows // 3 + 1
        for part in parts:
            path = self._folder / f"{part}.parquet"
            pq.write_table(self._rows.slice(part * batch_size, batch_size), path)
            os.utime(path, (1e9 + part, 1e9 + part))


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return MicroBatchFeed(
        spark, odd_dir, "feed_messages", tmp_path / "feed", ("received_at", "msg_id")
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_with_restarts(make_job, feed):
    """Run three batches: one uninterrupted, one failing just before commit and one just after."""
    feed.deliver(0, 1)
    with stopped_at_record(2):
        make_job().catch_up(feed.stream)
    feed.deliver(2)
    with stopped_at_record(2, just_after=True):
        make_job().follow(feed.stream, every="100 milliseconds")
    return make_job().catch_up(feed.stream)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (MinuteTotals, streams.STREAM_MINUTE_COUNT_SUM_SQL),
        (SlidingVwap, streams.STREAM_SLIDING_VWAP_SQL),
        (LatestPrices, streams.STREAM_LATEST_PRICE_SQL),
        (TradeDedup, streams.STREAM_TRADE_DEDUP_SQL),
        (SequenceGaps, streams.STREAM_SEQUENCE_GAPS_SQL),
    ],
    ids=["totals", "vwap", "ticker", "dedup", "gaps"],
)
def test_feed_job_recovers_after_restarts(spark, odd_dir, feed, folder, job, statement):
    assert_matches_sql(
        run_with_restarts(lambda: job(spark, folder), feed), statement, odd_dir
    )


def test_live_market_table_recovers_after_restarts(spark, odd_dir, feed, folder):
    static_tables = read_landed_tables(
        spark, odd_dir, "fx_minutes", "dominance", "market_cap"
    )
    result = run_with_restarts(
        lambda: LiveMarketTable(spark, folder, *static_tables), feed
    )
    assert_matches_sql(result, streams.STREAM_MARKET_TABLE_SQL, odd_dir)


def test_scoring_resumes_with_saved_model(spark, odd_dir, feed, folder):
    save_model(
        spark,
        fit_linear(build_examples(load(spark, odd_dir, "model_rows"))),
        f"{folder}/model",
    )
    series = read_landed_tables(spark, odd_dir, "dominance", "market_cap")

    def make_job():
        return PriceScoring(
            spark, folder, load_model(spark, f"{folder}/model"), *series
        )

    single_pass_df = streams.stream_price_scoring(spark, odd_dir)
    assert_same_table(
        run_with_restarts(make_job, feed).toArrow(), single_pass_df.toArrow()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (FeedLanding, streams.STREAM_FEED_LANDING_SQL),
        (ClosedMinutes, streams.STREAM_CLOSED_MINUTES_SQL),
        (PriceSwings, streams.STREAM_PRICE_SWINGS_SQL),
    ],
    ids=["landing", "closed minutes", "swings"],
)
def test_append_job_replay_is_idempotent(
    spark, odd_dir, feed, folder, tmp_path, job, statement
):
    feed.deliver(0, 1)
    job(spark, folder).catch_up(feed.stream)
    # Delete the last commit marker to simulate a failure right after the batch was written.
    last_commit = max(
        (tmp_path / "job" / "checkpoints" / "table" / "commits").glob("[0-9]")
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    feed.deliver(2)
    assert_matches_sql(job(spark, folder).catch_up(feed.stream), statement, odd_dir)


def test_trades_join_rates_in_any_arrival_order(spark, odd_dir, feed, folder, tmp_path):
    rates = MicroBatchFeed(spark, odd_dir, "fx_minutes", tmp_path / "rates")

    def run_conversion():
        job = TradeConversion(spark, folder)
        return job.catch_up(job.both(feed.stream, rates.stream))

    feed.deliver(0)
    assert run_conversion().isEmpty()
    rates.deliver(0)
    feed.deliver(1)
    with stopped_at_record(2):
        run_conversion()
    rates.deliver(1, 2)
    feed.deliver(2)
    assert_matches_sql(run_conversion(), streams.STREAM_TRADE_RATE_JOIN_SQL, odd_dir)


def trade(number, second=0, delay=0):
    return (
        number,
        epoch_to_datetime(second + delay),
        1,
        number,
        "trade",
        "USD",
        epoch_to_datetime(second),
        10.0,
        1.0,
        None,
    )


@pytest.fixture
def send(spark, tmp_path, folder):
    """Return a function that writes messages to a new file and runs a job on all pending input."""

    def run(job, *messages):
        write_table(
            tmp_path / "feed" / f"{messages[0][0]}.parquet", "feed_messages", messages
        )
        stream = stream_landed_table(spark, str(tmp_path / "feed"), "feed_messages")
        return job(spark, folder).catch_up(stream)

    return run


def test_minute_is_finalized_after_ten_minutes_and_never_updated(spark, send, folder):
    assert_rows(
        send(ClosedMinutes, trade(1, 30), trade(2, 59, delay=600), trade(3, 659.999)),
        [],
    )
    finalized = [("USD", "1970-01-01 00:00", 2, 20.0)]
    assert_rows(send(ClosedMinutes, trade(4, 660)), finalized)
    assert_rows(
        send(ClosedMinutes, trade(5, 30, delay=640), trade(6, 9_000, delay=-8_000)),
        finalized,
    )
    assert_rows(spark.read.parquet(f"{folder}/late").select("msg_id"), [(5,), (6,)])


@pytest.mark.parametrize("job", [ClosedMinutes, PriceSwings])
def test_trade_behind_watermark_fails_job(send, job):
    send(job, trade(1, 30), trade(2, 5_000))
    with pytest.raises(OutOfOrderFeedError, match="order of arrival"):
        send(job, trade(3, 40))


def test_write_amplification_is_bounded_over_twenty_batches(spark, tmp_path):
    for minute in range(20):
        seq_nos = range(20 * minute, 20 * minute + 20, 2)
        trades = [
            (*trade(n, 60 * minute)[:5], "EUR", *trade(n, 60 * minute)[6:])
            for n in seq_nos
        ]
        quotes = [("EURUSD", 60 * (minute - 1), 2.0)]
        lines = [f"{60 * n},1,1" for n in seq_nos]
        for path in (
            write_table(
                tmp_path / "feed" / f"{minute}.parquet", "feed_messages", trades
            ),
            write_table(tmp_path / "fx" / f"{minute}.parquet", "fx_minutes", quotes),
            write_lines(tmp_path / "in" / f"{minute}USD.csv.gz", lines),
        ):
            os.utime(path, (1e9 + minute, 1e9 + minute))
    messages = stream_landed_table(
        spark, str(tmp_path / "feed"), "feed_messages", files_per_batch=1
    )
    rates = stream_landed_table(
        spark, str(tmp_path / "fx"), "fx_minutes", files_per_batch=1
    )
    streams_by_job = {
        TradeConversion: TradeConversion.both(messages, rates),
        SequenceGaps: messages,
        TickFileIngest: stream_tick_lines(
            spark, str(tmp_path / "in"), files_per_batch=1
        ),
    }

    def run(job):
        return (
            job(spark, str(tmp_path / job.__name__))
            .catch_up(streams_by_job[job])
            .count()
        )

    assert run_concurrently(spark, run, list(streams_by_job)) == [190, 199, 200]
    for job in streams_by_job:
        assert 200 <= count_rows_written(tmp_path / job.__name__ / "table") <= 3 * 200


def test_late_messages_close_shorten_and_split_gaps(send):
    gaps = send(SequenceGaps, *map(trade, [1, 3, 7, 13]))
    assert_rows(gaps, [(1, 2, 2, 1), (1, 4, 6, 3), (1, 8, 12, 5)])
    gaps = send(SequenceGaps, *map(trade, [2, 4, 10, 13]))
    assert_rows(gaps, [(1, 5, 6, 2), (1, 8, 9, 2), (1, 11, 12, 2)])


def test_duplicates_are_detected_at_bitmap_word_boundaries(send):
    seq_nos = [-65, -64, -1, 0, 63, 64, 2**63 - 1]
    send(TradeDedup, *map(trade, seq_nos))
    incoming = [1, 62, -2, *seq_nos]
    deduped_df = send(
        TradeDedup, *((100 + i, *trade(n)[1:]) for i, n in enumerate(incoming))
    )
    expected = [(seq_no, seq_no) for seq_no in seq_nos] + [
        (1, 100),
        (62, 101),
        (-2, 102),
    ]
    assert_rows(deduped_df.select("seq_no", "msg_id"), expected)


@pytest.mark.parametrize("name", ["feed", "feed.parquet"])
def test_missing_feed_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="does not exist"):
        stream_landed_table(spark, str(tmp_path / name), "feed_messages")


@pytest.mark.parametrize("large_file_bytes", [40, ticks.LARGE_FILE_BYTES])
def test_trade_files_are_ingested_exactly_once(
    spark, folder, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(ticks, "LARGE_FILE_BYTES", large_file_bytes)

    def run_ingest():
        return TickFileIngest(spark, folder).catch_up(
            stream_tick_lines(spark, str(input_dir))
        )

    input_dir = tmp_path / "inbox"
    write_lines(
        input_dir / "alderUSD.csv.gz",
        ["1,10,1", "1,10,1", "61,5,1", "1,ten,1", "1,ten,1"],
    )
    write_lines(input_dir / "cedarUSD.csv.gz" / "part-0.txt.gz", ["2,1,1"])
    write_lines(input_dir / "birchUSD.csv.gz.tmp", ["1,999,1"])
    with stopped_at_record():
        run_ingest()
    with stopped_at_record(just_after=True):
        run_ingest()
    os.utime(write_lines(input_dir / "birchUSD.csv.gz", ["59.9,20,1"]), (1e9, 1e9))
    write_lines(input_dir / "cedarUSD.csv.gz" / "part-1.txt.gz", ["3,1,1"])
    expected = [
        ("USD", "1970-01-01 00:00", 5, 42.0, 3),
        ("USD", "1970-01-01 00:01", 1, 5.0, 1),
    ]
    assert_rows(run_ingest(), expected)
    quarantine_df = spark.read.parquet(f"{folder}/quarantine").drop("batch")
    assert_rows(quarantine_df, [("alderUSD.csv.gz", "1,ten,1", "bad_price", 2)])
