"""End-to-end tests for the compaction and prediction jobs with CSV input and output."""

import os
from math import inf, nan

import numpy as np
import pytest

from tests.compare import assert_rows, assert_same_table
from tests.rows import epoch_to_datetime, read_dataset_lines, write_lines, write_table
from tickloom.cli import main
from tickloom.jobs.prediction import run_compaction
from tickloom.models.store import load_model
from tickloom.plans.models import linear_price_predictions
from tickloom.sinks.csv import write_result
from tickloom.sources.model_input import read_model_rows
from tickloom.sources.tables import load, table_path

HEADER = "minute_label,dominance,cap,price"


def test_compaction_keeps_row_from_latest_run(spark, tmp_path):
    part_files = {
        "part-z.csv": [
            HEADER,
            "2018-01-01 00:00,1,1,1",
            "2018-01-01 00:01,2,2,Infinity",
        ],
        "part-a.csv": [
            HEADER,
            *["2018-01-01 00:00,3,3,3"] * 5,
            "2018-01-01 00:00,4,,NaN",
        ],
    }
    for offset, (name, lines) in enumerate(part_files.items()):
        os.utime(
            write_lines(tmp_path / "result" / name, lines), (1e9 + offset, 1e9 + offset)
        )
    main(["compact", str(tmp_path / "result"), str(tmp_path / "input")], spark)
    compacted = read_model_rows(spark, str(tmp_path / "input")).drop(
        "row_id", "written_at"
    )
    assert_rows(
        compacted, [("2018-01-01 00:00", 4, None, nan), ("2018-01-01 00:01", 2, 2, inf)]
    )


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    first_df = run_compaction(
        spark, table_path(odd_dir, "model_rows"), str(tmp_path / "once")
    )
    second_df = run_compaction(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert_same_table(
        *(df.drop("row_id", "n_rows").toArrow() for df in (first_df, second_df)), 0
    )


def test_prediction_job_reads_uncompacted_result_directory(spark, sample_dir, tmp_path):
    df = load(spark, sample_dir, "model_rows").drop("row_id")
    write_result(df, str(tmp_path / "result"), files=3)
    out_dir = tmp_path / "out"
    main(["predict", str(tmp_path / "result"), str(out_dir)], spark)

    scores = read_dataset_lines(
        out_dir / "scores", header="model_name,n_train,n_test,r2,r2_swapped"
    )
    assert [line.split(",")[0] for line in scores] == ["linear", "neural", "tree"]
    n_unusable = spark.read.parquet(str(out_dir / "unusable")).count()
    for name, n_train, n_test, r2, r2_swapped in (line.split(",") for line in scores):
        lines = read_dataset_lines(
            out_dir / "series" / f"model_name={name}", "row_id,ts,price,predicted"
        )
        _, timestamps, *values = zip(*(line.split(",") for line in lines), strict=True)
        price, predicted = np.array(values, dtype=float)
        assert list(timestamps) == sorted(timestamps)
        assert int(n_test) == len(lines)
        assert int(n_train) + int(n_test) + n_unusable == df.count() + 3
        mse = np.mean((price - predicted) ** 2)
        assert float(r2) == pytest.approx(1 - mse / price.var())
        assert float(r2_swapped) == pytest.approx(1 - mse / predicted.var())
        if name == "linear":
            expected = linear_price_predictions(spark, sample_dir).toArrow()[
                "predicted"
            ]
            np.testing.assert_allclose(np.sort(predicted), np.sort(expected))
        else:
            assert float(r2) > 0.97


def test_writes_chart_for_each_selected_model(spark, odd_dir, tmp_path):
    options = "--models tree neural --bins 2 --shards 1 --mode overwrite".split()
    main(["chart", table_path(odd_dir, "model_rows"), str(tmp_path), *options], spark)
    header = "row_no,row_id,ts,price,predicted"
    tree_rows, neural_rows = (
        [
            line.split(",")
            for line in read_dataset_lines(tmp_path / f"model_name={name}", header)
        ]
        for name in ("tree", "neural")
    )
    assert [row[:4] for row in tree_rows] == [row[:4] for row in neural_rows]
    assert [int(row[0]) for row in tree_rows] == sorted(
        int(row[0]) for row in tree_rows
    )
    assert 1 <= len({row[4] for row in tree_rows}) <= 2**3


def test_refresh_replaces_saved_model_only_if_candidate_is_better(spark, tmp_path):
    # Historical prices are constant at 10. New prices rise by 10 a day; days 9 and 10 are held out.
    days = [2, 3, 9, 10]
    tables = {
        "trades": [
            (d, "a", "USD", epoch_to_datetime(86_400 * d), 10.0 * d, 1.0, None)
            for d in days
        ],
        "fx_minutes": [],
        "dominance": [(epoch_to_datetime(86_400 * d), 50.0) for d in days],
        "market_cap": [(epoch_to_datetime(86_400 * d), 1e9) for d in days],
        "model_rows": [(d, f"1970-01-0{d + 1} 00:00", 50.0, 1e9, 10.0) for d in (0, 1)],
    }
    paths = {
        name: write_table(tmp_path / f"{name}.parquet", name, tables[name])
        for name in tables
    }
    history_path = str(tmp_path / "history")
    model_path = str(tmp_path / "model")

    def refresh(output):
        options = [
            "--trades",
            paths["trades"],
            "--rates",
            paths["fx_minutes"],
            "--output",
            output,
        ]
        options += [
            "--dominance",
            paths["dominance"],
            "--market-cap",
            paths["market_cap"],
        ]
        main(
            ["refresh-model", paths["model_rows"], history_path, model_path, *options],
            spark,
        )
        return spark.read.parquet(output)

    # The least-squares fit to (0, 10), (1, 10), (2, 20) and (3, 30) is 7 + 7 * day.
    old_rmse = ((80**2 + 90**2) / 2) ** 0.5
    new_rmse = ((20**2 + 23**2) / 2) ** 0.5
    first_df = refresh(str(tmp_path / "first"))
    second_df = refresh(str(tmp_path / "second"))
    assert_rows(
        first_df,
        [("current", 2, 2, old_rmse, False), ("candidate", 4, 2, new_rmse, True)],
    )
    assert_rows(
        second_df,
        [("current", 4, 2, new_rmse, True), ("candidate", 4, 2, new_rmse, False)],
    )
    assert load_model(spark, model_path).intercept == pytest.approx(7)
