"""End-to-end tests for the data cleaning jobs. The malformed records are synthetic."""

import json
import random
import uuid
from decimal import Decimal

import pytest

from tests.compare import assert_rows, assert_same_table
from tests.rows import read_dataset_lines, make_df, write_lines
from tickloom.cli import main
from tickloom.sources import ticks
from tickloom.sources.repair import repair_lines
from tickloom.sources.series_files import read_minute_rates, series_schema
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.ticks import (
    get_rejected_lines,
    read_tick_lines,
    parse_valid_ticks,
)


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs a subcommand with path arguments relative to ``tmp_path``."""
    return lambda command, *paths: main(
        [command, *(str(tmp_path / path) for path in paths)], spark
    )


def test_series_schema_has_time_and_one_float_per_measure(spark):
    measures = ["bid", "ask", "size"]
    schema = series_schema(measures).simpleString()
    assert schema == "struct<time:double,bid:float,ask:float,size:float>"
    rows = [(1, "aUSD.csv.gz", "5,1,2,3"), (2, "aUSD.csv.gz", "5,1,,3")]
    lines = make_df(spark, "tick_lines", rows)
    assert_rows(parse_valid_ticks(lines, measures), [(1, "a", "USD", 5, 1.0, 2.0, 3.0)])
    assert_rows(
        get_rejected_lines(lines, measures).select("line_id", "reason"),
        [(2, "bad_ask")],
    )


@pytest.mark.parametrize("large_file_bytes", [40, ticks.LARGE_FILE_BYTES])
def test_trade_files_are_loaded_and_validated(
    spark, run_job, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(ticks, "LARGE_FILE_BYTES", large_file_bytes)
    write_lines(
        tmp_path / "in" / "alderUSD.csv.gz", ["20.9,0.1,-1", "15,2", "20.5,2,1e-2"]
    )
    write_lines(tmp_path / "in" / "100% 木EUR.csv.gz", ["7,16777217,0"])
    write_lines(tmp_path / "in" / "alderGBP.csv.gz", ["1,1,1"])
    run_job("load-ticks", "in/*.csv.gz", "ticks", "quarantine")
    ticks_df = spark.read.parquet(str(tmp_path / "ticks"))
    alder_rows = [("alder", "USD", 20, 0.1, -1), ("alder", "USD", 20, 2, 0.01)]
    assert_rows(
        ticks_df.drop("line_id"), [*alder_rows, ("100% 木", "EUR", 7, 2**24, 0)]
    )
    assert ticks_df.select("line_id").distinct().count() == 3
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("line_id")
    assert_rows(quarantine_df, [("alderUSD.csv.gz", "15,2", "field_count")])
    run_job("validate-ticks", "in", "verdicts")
    assert_rows(
        spark.read.parquet(str(tmp_path / "verdicts")),
        [
            ("alderUSD.csv.gz", "USD", 3, 1, 2, 1, False),
            ("100% 木EUR.csv.gz", "EUR", 1, 0, None, 0, True),
            ("alderGBP.csv.gz", None, 1, 0, None, 0, False),
        ],
    )


def test_line_id_encodes_line_number_for_any_file_size(spark, tmp_path, monkeypatch):
    for venue in ("alder", "birch", "part-one"):
        write_lines(
            tmp_path / f"{venue}USD.csv.gz", [f"{n},1,1" for n in range(1, len(venue))]
        )
    baseline = parse_valid_ticks(read_tick_lines(spark, str(tmp_path))).toArrow()
    monkeypatch.setattr(ticks, "LARGE_FILE_BYTES", 1)
    assert_same_table(
        parse_valid_ticks(read_tick_lines(spark, str(tmp_path))).toArrow(), baseline
    )
    rows = baseline.to_pandas()
    assert rows.venue.value_counts().to_dict() == {
        "alder": 4,
        "birch": 4,
        "part-one": 7,
    }
    assert rows.line_id.is_unique
    assert (rows.line_id % ticks.LINE_IDS_PER_FILE).equals(rows.epoch_s)


def test_fractional_seconds_are_truncated_not_rounded(spark):
    lines = make_df(
        spark, "tick_lines", [(1, "aUSD.csv.gz", "1519257659.999999999,1,1")]
    )
    assert_rows(parse_valid_ticks(lines).select("epoch_s"), [(1519257659,)])
    assert_rows(
        ticks.aggregate_tick_lines(lines)[0].select("minute"), [(1519257600 // 60,)]
    )


def test_loading_reads_each_line_once(spark):
    n_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(
        [(1, "aUSD.csv.gz", "1,2,3"), (2, "aUSD.csv.gz", "")], 1
    )
    lines = spark.createDataFrame(
        rdd.map(lambda row: n_read.add(1) or row), SCHEMAS["tick_lines"]
    )
    assert [df.count() for df in ticks.split_ticks_and_rejects(lines)] == [1, 1]
    assert n_read.value == 2


def test_every_repaired_trade_matches_an_original(spark):
    rng, originals, rows = random.Random(0), set(), []
    for line_id in range(3_000):
        second = rng.randrange(1_400_000_000, 1_600_000_000)
        line = ""
        for n_remaining in reversed(range(rng.randint(2, 4))):
            second += rng.randrange(100)
            millis = f"{rng.randrange(1_000):03d}"
            time = rng.choice([f"{second}", f"{second}.{millis}"])
            raw_time = time.replace(".", rng.choice(["", "."]))
            measures = (
                f"{rng.randrange(999)},{round(rng.uniform(0, 20), rng.randrange(12))}"
            )
            originals.add((line_id, Decimal(time), measures))
            # At the end of a line, three digits or fewer are indistinguishable from the amount.
            truncated = raw_time[: rng.randint(1 if n_remaining else 4, 9)]
            line += truncated if rng.random() < 0.2 else f"{raw_time},{measures}"
        rows.append((line_id, "aUSD.csv.gz", line))
    rows.append((-1, "aUSD.csv.gz", "1519257600,100,0.5" + "1519257601000,101,0.2"))
    manual_trades = {(-1, 1519257600, "100,0.5"), (-1, 1519257601, "101,0.2")}

    repaired = set()
    for row in repair_lines(
        get_rejected_lines(make_df(spark, "tick_lines", rows))
    ).collect():
        time, _, measures = row.tick_line.partition(",")
        repaired.add((row.line_id, Decimal(time), measures))
    assert repaired - originals == manual_trades
    assert len(repaired) > len(originals) / 3


def test_quarantined_lines_are_repaired_into_trade_files(spark, run_job, tmp_path):
    recoverable = [
        "1519257600250,€7.5,1,sell",
        "1519257601,8.0000000000,21519257602,9,3",
    ]
    ambiguous = ["1519257603,$7.5,1", "1519257604,8,11519257605,NaN,1", "1519257606,8"]
    write_lines(
        tmp_path / "in" / "alderEUR.csv.gz",
        ["1519257600,7,1", *recoverable, *ambiguous],
    )
    run_job("quarantine-lines", "in", "quarantine")
    run_job("repair-lines", "quarantine", "repaired")
    run_job("load-ticks", "repaired/*EUR.csv.gz", "recovered", "still bad")
    trades = [(1519257600, 7.5, 1), (1519257601, 8, 2), (1519257602, 9, 3)]
    recovered_df = spark.read.parquet(str(tmp_path / "recovered")).drop("line_id")
    assert_rows(recovered_df, [("alder", "EUR", *trade) for trade in trades])
    assert spark.read.parquet(str(tmp_path / "still bad")).isEmpty()


def test_deduplicates_overlapping_exports_but_keeps_identical_fills(spark, tmp_path):
    def write_export(name, *seconds):
        lines = [f"1970-01-01 00:00:0{second},8,1" for second in seconds]
        write_lines(tmp_path / name, ["timestamp,price,amount", *lines])

    write_export("raw1.csv", 1, 1, 2, 3)
    write_export("raw2.csv", 2, 3, 3, 4)
    write_export("raw-last.csv", 4, 5)
    paths = (
        str(tmp_path / name) for name in ("raw*.csv", "cedarUSD.csv.gz", "reports")
    )
    main(["merge-vendor", *paths, "--drop-overlaps"], spark)
    merged = read_dataset_lines(tmp_path / "cedarUSD.csv.gz")
    assert sorted(merged) == [f"{second},8,1" for second in (1, 1, 2, 3, 3, 4, 5)]


def test_vendor_exports_are_read_by_header_and_appended(spark, run_job, tmp_path):
    header = "timestamp,price,amount"
    exports = {
        "raw1.csv": [header, "2018-02-22T00:00:00.250Z,7.50,-1", "2018-02-30,1,1"],
        "raw2.csv": [
            "amount,note,timestamp,price",
            '2,"a, ""b""",2018-02-22 00:00:01, 8 ',
        ],
        "raw3.csv": [],
        "raw17.csv": [header, header, "2018-02-22 00:00:01,,1"],
    }
    for name, lines in exports.items():
        write_lines(tmp_path / "in 2018" / name, lines)
    run_job("merge-vendor", "in 2018/raw*.csv", "out/cedarUSD.csv.gz", "reports")
    merged = sorted(read_dataset_lines(tmp_path / "out" / "cedarUSD.csv.gz"))
    assert merged == ["1519257600.25,7.50,-1", "1519257601, 8 ,2"]
    counts = read_dataset_lines(
        tmp_path / "reports" / "file_counts", "file_no,n_rows,n_good,n_rejected"
    )
    assert sorted(counts) == ["1,2,1,1", "17,2,0,2", "2,1,1,0"]
    rejected_df = spark.read.parquet(str(tmp_path / "reports" / "quarantine"))
    reasons = [(1, "bad_time"), (17, "bad_time"), (17, "bad_price")]
    assert_rows(rejected_df.select("file_no", "reason"), reasons)

    run_job("merge-vendor", "in 2018/raw2.csv", "out/cedarUSD.csv.gz", "reports")
    trades = parse_valid_ticks(
        read_tick_lines(spark, str(tmp_path / "out" / "*USD.csv.gz"))
    )
    assert_rows(
        trades.select("venue", "price"), [("cedar", 7.5), ("cedar", 8), ("cedar", 8)]
    )


def test_spark_job_count_is_independent_of_export_count(spark, run_job, tmp_path):
    def count_spark_jobs(n_files):
        group = uuid.uuid4().hex
        for n in range(n_files):
            write_lines(
                tmp_path / group / f"{n}.csv", ["timestamp,price,amount", "soon,8,1"]
            )
        spark.sparkContext.setJobGroup(group, "merge")
        run_job("merge-vendor", group, f"{group}USD.csv.gz", f"{group} reports")
        spark.sparkContext.setJobGroup("other", "other")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert count_spark_jobs(20) == count_spark_jobs(2)


def test_export_missing_required_column_raises(run_job, tmp_path):
    write_lines(tmp_path / "raw1.csv", ["timestamp,price", "2018-02-22 00:00:01,8"])
    with pytest.raises(ValueError, match="no column amount"):
        run_job("merge-vendor", "raw1.csv", "cedarUSD.csv.gz", "reports")


def test_daily_rates_are_upsampled_to_hourly_and_minute_files(spark, run_job, tmp_path):
    def write_daily_rates(name, rate):
        points = [
            {"PointInTime": 1367107200999, "InterbankRate": rate},
            {"InterbankRate": 9},
        ]
        write_lines(
            tmp_path / "in" / name, [json.dumps({"HistoricalPoints": points}, indent=2)]
        )

    write_daily_rates("EURUSD.json", 1.25)
    write_daily_rates("JPYUSD-april.json", 0.5)
    write_lines(
        tmp_path / "in" / "JPYUSD-may.json", ['{"HistoricalPoints": [{"PointIn']
    )
    run_job("daily-to-hourly", "in", "hourly", "unreadable")
    (corrupt_record,) = read_dataset_lines(tmp_path / "unreadable")
    assert json.loads(corrupt_record)["pair"] == "JPYUSD"

    write_daily_rates("JPYUSD-april.json", 0.0102)
    run_job("daily-to-hourly", "in/JPY*", "hourly", "unreadable")
    rates = {"EURUSD": 1.25, "JPYUSD": 0.0102}
    for pair, rate in rates.items():
        lines = read_dataset_lines(
            tmp_path / "hourly" / f"pair={pair}", header="timestamp,ratio"
        )
        assert sorted(lines) == [
            f"{1367107200 + 3_600 * hour},{rate}" for hour in range(24)
        ]

    run_job("hourly-to-minutes", "hourly", "minutes")
    locations = {pair: str(tmp_path / "minutes" / f"pair={pair}") for pair in rates}
    expected = [
        (pair, 1367107200 + 60 * n, rates[pair]) for pair in rates for n in range(1_440)
    ]
    assert_rows(read_minute_rates(spark, locations, strict=True), expected)


def test_minute_rates_are_appended(run_job, tmp_path):
    lines = ["ratio,timestamp", "0.5,7.9", "0.6,1519257600000", "0.7,", ",9"]
    write_lines(tmp_path / "JPYUSD.csv", lines)
    for _ in range(2):
        run_job("hourly-to-minutes", "JPYUSD.csv", "minutes")
    quotes = [(7, "0.5"), (9, "")] * 2
    expected = [
        f"{start + 60 * minute},{ratio}"
        for start, ratio in quotes
        for minute in range(60)
    ]
    assert sorted(read_dataset_lines(tmp_path / "minutes" / "pair=JPYUSD")) == sorted(
        expected
    )


def test_flatten_series_skips_and_records_failed_downloads(run_job, tmp_path, caplog):
    def make_response(window, status, body):
        fetch = {
            "fetch_id": window,
            "data_key": "coin",
            "fetched_at": "2018-04-05T19:49:56Z",
        }
        return json.dumps(
            fetch | {"window_start_ms": window, "http_status": status, "body": body}
        )

    responses = [
        make_response(
            1, 200, '{"coin": [[1367174841000, 94.17], [1367174842000, null]]}'
        ),
        make_response(2, 503, '{"coin": [[1, 2]]}'),
        make_response(3, None, None),
        make_response(4, 200, '{"coin": []}'),
    ]
    write_lines(tmp_path / "answers.jsonl", responses)
    for _ in range(2):
        run_job("flatten-series", "answers.jsonl", "series", "failed")
    lines = read_dataset_lines(tmp_path / "series" / "data_key=coin")
    assert sorted(lines) == ["1367174841000,94.17", "1367174842000,"]
    failed = [
        json.loads(line)["window_start_ms"]
        for line in read_dataset_lines(tmp_path / "failed")
    ]
    assert sorted(failed) == [2, 2, 3, 3]
    assert "2 series fetches failed" in caplog.text


def test_missing_download_windows_are_listed_for_custom_series_keys(spark, tmp_path):
    def make_response(key, window, status):
        fetch = {"fetch_id": window, "data_key": key, "window_start_ms": window}
        return json.dumps(
            fetch | {"http_status": status, "body": json.dumps({key: [[1, 2]]})}
        )

    day_ms = 86_400_000
    responses = [
        make_response("share", 0, 200),
        make_response("share", day_ms, 503),
        make_response("value", day_ms, 200),
    ]
    log = write_lines(tmp_path / "answers.jsonl", responses)
    output = str(tmp_path / "missing")
    options = f"--start-ms 0 --end-ms {2 * day_ms} --series-keys share value".split()
    main(["missing-downloads", log, *options, "--output", output], spark)
    windows_df = spark.read.parquet(output).select(
        "data_key", "window_start_ms", "coverage"
    )
    assert_rows(windows_df, [("share", day_ms, "failed"), ("value", 0, "unrequested")])
