"""Test the market jobs on real files and catalog tables against hand-computed results.

The malformed lines and documents are synthetic test data.
"""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows
from tests.rows import (
    epoch_to_datetime,
    read_dataset_lines,
    make_df,
    read_part_files,
    write_lines,
)
from tickloom.cli import main
from tickloom.jobs.market import BadLinesError
from tickloom.operators.quality import summarize_datasets
from tickloom.sources.datasets import Datasets, UnknownDatasetError
from tickloom.sources.model_input import read_minute_market
from tickloom.sources.series_files import TimeUnitError

FILES = {
    "alderUSD.csv.gz": ["1400000000,100,1", "1400000050,104,9"],
    "birch & coUSD.csv.gz": ["1400000030.5, 102 ,-2", "1400000200,110,1"],
    "alderEUR.csv.gz": ["1400000010,80,1"],
    "alderJPY.csv.gz": ["1400000050,10000,1"],
    "alderGBP.csv.gz": ["1400000010,60,1"],
    "alderUSD.csv.gz.tmp": ["half a line"],
    "EURUSD.csv": ["1400000000,1.0", "1400000001,1.5", "1400000002,NaN"],
    "JPYUSD.csv": ["1399990000,0.01"],
    "dom.csv": ["1400000000,90", "1400000005,92", "1400000045,90", "1400000110,89"],
    "cap.csv": ["1400000001,1e9"],
}
# The 16:54 JPY trade has no FX rate, so it counts as 0 in the average. 16:56 has no dominance.
EXPECTED_MARKET_ROWS = [
    ("2014-05-13 16:53", 91.0, 1e9, (100 + 102 + 80 * 1.25) / 3),
    ("2014-05-13 16:54", 90.0, None, 52.0),
    ("2014-05-13 16:55", 89.0, None, None),
]


@pytest.fixture
def inputs(tmp_path):
    for name, lines in FILES.items():
        write_lines(tmp_path / "in" / name, lines)
    return tmp_path / "in"


@pytest.fixture
def run_job(spark, inputs, tmp_path):
    def run(*options):
        main(["minute-market", str(inputs), str(tmp_path / "result"), *options], spark)
        return read_minute_market(spark, str(tmp_path / "result"))

    return run


def test_minute_market_appends_by_default_and_supports_overwrite(run_job):
    assert_rows(run_job("--strict"), EXPECTED_MARKET_ROWS)
    assert_rows(run_job(), EXPECTED_MARKET_ROWS * 2)
    assert_rows(run_job("--mode", "overwrite"), EXPECTED_MARKET_ROWS)


def test_price_spine_with_missing_rate_trades_dropped(run_job):
    expected = [
        EXPECTED_MARKET_ROWS[0],
        ("2014-05-13 16:54", 90.0, None, 104.0),
        ("2014-05-13 16:56", None, None, 110.0),
    ]
    assert_rows(run_job("--spine", "price", "--missing-rate", "drop"), expected)


def test_carry_rates_forward_fills_missing_rates(run_job):
    converted = ("2014-05-13 16:54", 90.0, None, (104 + 10_000 * 0.01) / 2)
    assert_rows(
        run_job("--carry-rates"),
        [EXPECTED_MARKET_ROWS[0], converted, EXPECTED_MARKET_ROWS[2]],
    )


def test_minute_history_from_loaded_ticks_matches_minute_market(
    spark, inputs, tmp_path
):
    ticks_path = str(tmp_path / "ticks")
    result_path = str(tmp_path / "result")
    main(
        [
            "load-ticks",
            str(inputs / "*.csv.gz"),
            ticks_path,
            str(tmp_path / "quarantine"),
        ],
        spark,
    )
    _, *series_dfs = Datasets.in_folder(str(inputs)).read(spark)
    for name, df in zip(("quotes", "shares", "caps"), series_dfs, strict=True):
        df.createOrReplaceTempView(name)
    table_options = "--rates quotes --dominance shares --market-cap caps".split()
    main(["minute-history", result_path, "--trades", ticks_path, *table_options], spark)
    assert_rows(read_minute_market(spark, result_path), EXPECTED_MARKET_ROWS)


def test_writes_twenty_part_files_with_headers(run_job, tmp_path):
    points = [f"{1400000000000 + 300_000 * n},90" for n in range(500)]
    dominance_path = write_lines(tmp_path / "downloaded.csv", points)
    run_job("--dataset", f"dominance={dominance_path}", "--series-unit", "ms")
    assert len(read_part_files(tmp_path / "result")) == 20
    lines = read_dataset_lines(
        tmp_path / "result", header="minute_label,dominance,cap,price"
    )
    assert len(lines) == 500
    assert min(lines) == "2014-05-13 16:53,90.0,,100.66666666666667"


def test_malformed_trade_lines_fail_in_strict_mode_or_are_quarantined(
    spark, run_job, inputs, tmp_path, caplog
):
    write_lines(
        inputs / "cedar +1USD.csv.gz",
        ["timestamp,price,amount", "", "1400000000,NaN,1"],
    )
    with pytest.raises(BadLinesError, match="3 bad trade lines"):
        run_job("--strict")
    assert not (tmp_path / "result").exists()
    assert_rows(run_job(), EXPECTED_MARKET_ROWS)
    assert "3 trade lines are bad" in caplog.text
    quarantine_df = spark.read.parquet(str(tmp_path / "result-quarantine")).drop(
        "line_id"
    )
    reasons = {
        "timestamp,price,amount": "bad_time",
        "": "blank",
        "1400000000,NaN,1": "bad_price",
    }
    assert_rows(
        quarantine_df, [("cedar +1USD.csv.gz", *item) for item in reasons.items()]
    )


def test_malformed_series_line_fails_only_in_strict_mode(run_job, inputs):
    write_lines(inputs / "cap.csv", ["time,cap", "1e300,5", *FILES["cap.csv"]])
    with pytest.raises(Exception, match="cap.csv"):
        run_job("--strict")
    assert_rows(run_job(), EXPECTED_MARKET_ROWS)


def test_summarize_datasets_counts_rows_and_minutes(spark, inputs):
    report = summarize_datasets(*Datasets.in_folder(str(inputs)).read(spark))
    counts = {
        row.dataset: (row.n_rows, row.n_usable, row.n_minutes)
        for row in report.collect()
    }
    assert counts == dict.fromkeys(["eur", "jpy", "jpyusd", "cap"], (1, 1, 1)) | {
        "usd": (4, 4, 3),
        "eurusd": (3, 2, 1),
        "dominance": (4, 4, 3),
    }


def test_currency_without_files_yields_empty_dataset(spark, inputs, caplog):
    report = summarize_datasets(
        *Datasets.in_folder(str(inputs), jpy=f"{inputs}/z*JPY.csv.gz").read(spark)
    )
    row_counts = dict(report.select("dataset", "n_rows").collect())
    assert (len(row_counts), row_counts["jpy"], row_counts["usd"]) == (7, 0, 4)
    assert "no trade file matches" in caplog.text


def test_rejects_millisecond_timestamps_when_unit_is_seconds(run_job, inputs, tmp_path):
    write_lines(inputs / "dom.csv", ["1400000000000,90"])
    with pytest.raises(TimeUnitError, match="--series-unit ms"):
        run_job()
    assert not (tmp_path / "result").exists()


def test_rejects_unknown_dataset_names():
    datasets = Datasets.in_folder("/data", eur="/data/alderEUR.csv.gz")
    assert datasets.location("usd") == "/data/*USD.csv.gz"
    assert datasets.location("eur") == "/data/alderEUR.csv.gz"
    with pytest.raises(UnknownDatasetError):
        datasets.location("gbp")
    with pytest.raises(UnknownDatasetError):
        Datasets.in_folder("/data", gbp="/data/*GBP.csv.gz")


@pytest.fixture
def warehouse_options(spark):
    """Register the warehouse tables as temp views and return their CLI options.

    There is one trade table per venue and currency. The second hour has two EUR rates.
    """
    tables = {
        "usd_alder": ("price", [(10, 90.0), (3_610, 100.0)]),
        "usd_birch": ("price", [(3_620, 110.0)]),
        "eur_alder": ("price", [(3_630, 60.0)]),
        "eur_usd": ("ratio", [(3_600, 1.5), (5_400, 2.0)]),
        "jpy_usd": ("ratio", [(3_600, 0.01), (5_400, 0.02)]),
        "share": ("percent", [(3_700, 40.0), (3_700, 50.0), (3_800, 99.0)]),
        "value": ("amount", [(3_700, 5.0), (3_801, 7.0)]),
    }
    for name, (value_col, points) in tables.items():
        rows = [(epoch_to_datetime(epoch_s), value) for epoch_s, value in points]
        make_df(
            spark, f"timestamp timestamp, {value_col} double", rows
        ).createOrReplaceTempView(name)
    return (
        "--trades USD=usd_alder USD=usd_birch EUR=eur_alder --rates EUR=eur_usd JPY=jpy_usd "
        "--dominance share --market-cap value"
    ).split()


def test_hour_market_prints_one_row_per_rate(spark, warehouse_options, capsys):
    main(["hour-market", *warehouse_options, "--limit", "2"], spark)
    rows = [
        line.replace(" ", "").split("|")[2:5]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [cells for cells in rows if cells] == [
        ["price", "dominance", "cap"],
        ["100.0", "45.0", "5.0"],
        ["110.0", "45.0", "5.0"],
    ]


def test_hour_history_averages_rates(spark, warehouse_options, tmp_path):
    main(["hour-history", str(tmp_path), *warehouse_options], spark)
    assert sorted(
        read_dataset_lines(tmp_path, header="hour_start,n_trades,price,dominance,cap")
    ) == [
        "1970-01-01T00:00:00.000Z,1,90.0,,",
        "1970-01-01T01:00:00.000Z,3,105.0,45.0,5.0",
    ]


def test_raw_to_market_pipeline_can_be_rerun_with_overwrite(spark, inputs, tmp_path):
    def make_response(fetch_id, key, value):
        body = json.dumps({key: [[1400000000500, value]]})
        return json.dumps(
            {"fetch_id": fetch_id, "data_key": key, "http_status": 200, "body": body}
        )

    rates = {"HistoricalPoints": [{"PointInTime": 1399939200000, "InterbankRate": 1.5}]}
    write_lines(tmp_path / "rates" / "EURUSD.json", [json.dumps(rates)])
    write_lines(tmp_path / "rates" / "JPYUSD.json", ["<html>"])
    export_lines = ["timestamp,price,amount", "2014-05-13T16:53:01Z,98,1"]
    responses = [
        make_response(1, "coin", 91),
        make_response(2, "market_cap_by_available_supply", 5e9),
    ]
    sources = [
        write_lines(tmp_path / "export1.csv", export_lines),
        str(inputs / "*.csv.gz"),
        str(tmp_path / "rates"),
        write_lines(tmp_path / "answers.jsonl", responses),
    ]
    out_dir = tmp_path / "out"
    main(["raw-to-market", *sources, str(out_dir)], spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["raw-to-market", *sources, str(out_dir)], spark)
    main(["raw-to-market", *sources, str(out_dir), "--mode", "overwrite"], spark)
    expected = [("2014-05-13 16:53", 91.0, 5e9, (100 + 102 + 98 + 80 * 1.5) / 4)]
    assert_rows(read_minute_market(spark, str(out_dir / "market")), expected)
    assert read_dataset_lines(out_dir / "vendorUSD.csv.gz") == ["1399999981,98,1"]
    assert spark.read.parquet(str(out_dir / "minute_rates")).count() == 1_440
    assert_rows(
        spark.read.parquet(str(out_dir / "series")).select("epoch_s"),
        [(1400000000,)] * 2,
    )
    error_records = read_dataset_lines(out_dir / "reports" / "rate_documents")
    assert [json.loads(line)["pair"] for line in error_records] == ["JPYUSD"] * 2
