"""Sinks for rejected rows. There can be many, so rows go to files and only counts are logged."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Counts arrive via Spark's listener bus, which drops events under load. Time out to avoid hanging.
COUNT_WAIT_SECONDS = 30


def log_rows(rows: DataFrame, folder: str, what: str) -> None:
    """Append ``rows`` to a JSON Lines log and emit a warning with the row count."""
    with _observe_row_count(rows, folder, what) as observed_df:
        observed_df.write.json(folder, mode="append", ignoreNullFields=False)


def quarantine_rows(rows: DataFrame, folder: str, what: str, mode: str) -> None:
    """Write ``rows`` to Parquet in the given save mode and emit a warning with the row count."""
    with _observe_row_count(rows, folder, what) as observed_df:
        observed_df.write.parquet(folder, mode=mode)


@contextmanager
def _observe_row_count(rows: DataFrame, folder: str, what: str) -> Iterator[DataFrame]:
    """Count rows during the write to avoid an extra scan."""
    observation = Observation()

    def log_count() -> None:
        if count := observation.get["n"]:
            log.warning("%d %s; they are listed in %s", count, what, folder)

    yield rows.observe(observation, F.count("*").alias("n"))
    log_thread = Thread(target=log_count, daemon=True)
    log_thread.start()
    log_thread.join(COUNT_WAIT_SECONDS)
    if log_thread.is_alive():
        log.warning("it is not known how many %s; see %s", what, folder)
