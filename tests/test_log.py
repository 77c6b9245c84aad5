"""Test that all rejected rows are written and their count is logged when available."""

from threading import Event

import pytest
from pyspark.sql import Observation

from tickloom.sinks import log


@pytest.mark.parametrize("n_rows", [0, 3])
def test_warns_only_when_rows_are_quarantined(spark, tmp_path, caplog, n_rows):
    log.quarantine_rows(spark.range(n_rows), str(tmp_path), "rows are bad", "append")
    assert spark.read.parquet(str(tmp_path)).count() == n_rows
    assert (f"{n_rows} rows are bad" in caplog.text) == (n_rows > 0)


def test_row_count_observation_times_out_without_blocking_job(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(log, "COUNT_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    log.log_rows(spark.range(3), str(tmp_path), "rows are bad")
    assert spark.read.json(str(tmp_path)).count() == 3
    assert "not known how many rows are bad" in caplog.text
