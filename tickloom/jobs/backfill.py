"""Resumable backfill of the full minute price history, partitioned by date."""

from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, unix_date

from tickloom.functions.time import DAY, MINUTE, epoch_day_to_date, minute_label
from tickloom.operators.prices import blend, blended_price, trade_usd_legs
from tickloom.operators.trades import filter_blendable
from tickloom.sinks.table import StoredTable
from tickloom.workspace import materialize

DATES_PER_STEP = 31


class PriceBackfill:
    """Backfill minute prices to ``<folder>/prices/trade_date=<date>`` and track completed dates.

    A date is marked complete only after its partition is fully written. Any output that an
    interrupted run left for an unmarked date is overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.prices_folder = f"{folder}/prices"
        schema = "trade_date date, n_minutes bigint, n_trades bigint, mean_price double"
        self._finished = StoredTable(spark, f"{folder}/finished", schema, lit(0))

    def finished_dates(self) -> DataFrame:
        """Return each completed date with its minute count, trade count and mean minute price."""
        return self._finished.read()

    def run(
        self,
        trades: DataFrame,
        quotes: DataFrame,
        dates_per_step: int = DATES_PER_STEP,
        max_steps: int | None = None,
    ) -> None:
        """Backfill pending dates, oldest first, stopping after ``max_steps`` batches if set."""
        for days in islice(
            batched(self._pending_days(trades), dates_per_step), max_steps
        ):
            self._write_days(trades, quotes, days)

    def _pending_days(self, trades: DataFrame) -> list[int]:
        """Collect pending trade dates as epoch days (only 365 integers per year of trades)."""
        traded = filter_blendable(trades).select(DAY.of("ts")).distinct()
        completed = self.finished_dates().select(unix_date("trade_date").alias("day"))
        return sorted(
            row.day for row in traded.join(completed, "day", "left_anti").collect()
        )

    def _write_days(
        self, trades: DataFrame, quotes: DataFrame, days: tuple[int, ...]
    ) -> None:
        start, end = days[0], days[-1] + 1
        # The range predicate is pushed down, so each step scans only the row groups for its dates.
        trades = trades.filter(
            (col("ts") >= DAY.start(lit(start)))
            & (col("ts") < DAY.start(lit(end)))
            & DAY.of("ts").isin(*days)
        )
        quotes = quotes.filter(
            col("epoch_s").between(start * DAY.seconds, end * DAY.seconds - 1)
        )
        prices = materialize(
            blend(trade_usd_legs(trades, quotes))
            .select(
                epoch_day_to_date(DAY.of_bucket(MINUTE)).alias("trade_date"),
                minute_label(),
                "n_trades",
                blended_price(),
            )
            .repartition("trade_date")
        )
        prices.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.prices_folder, mode="overwrite", partitionBy="trade_date"
        )
        self._finished.write(
            prices.groupBy("trade_date").agg(
                count("*").alias("n_minutes"),
                F.sum("n_trades").alias("n_trades"),
                avg("price").alias("mean_price"),
            )
        )
