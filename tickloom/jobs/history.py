"""Daily warehouse job that archives trades from all venues and keeps minute prices in sync."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from tickloom.functions.time import DAY, MINUTE, minute_label
from tickloom.jobs.incremental import TradeArchive
from tickloom.operators.prices import blended_price, usd_legs
from tickloom.operators.rates import mean_rates
from tickloom.operators.trades import filter_blendable, bucket_totals
from tickloom.sinks.journal import Journal
from tickloom.sinks.table import StoredTable
from tickloom.sources.tables import create_literal_df


class PriceHistory:
    """Deduplicated trades in ``<folder>/archive`` and their minute prices in ``<folder>/prices``.

    A later load may correct a trade or move it to another date, so prices for the affected dates
    are recomputed rather than accumulated. Those dates are marked stale in a journal before the
    archive is updated, and cleared after their prices are written. If a run is interrupted in
    between, the next run completes the recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.archive = TradeArchive(spark, f"{folder}/archive")
        schema = "minute bigint, n_trades bigint, n_venues bigint, price double"
        self.table = StoredTable(
            spark, f"{folder}/prices", schema, DAY.of_bucket(MINUTE)
        )
        self._stale_days = Journal(spark, f"{folder}/stale")

    def merge(self, trades: DataFrame, quotes: DataFrame) -> None:
        """Archive the new loads in ``trades`` and recompute prices for the affected dates."""
        _, last_entry = self._stale_days.latest()
        stale_days = set(last_entry["days"] if last_entry else ())
        if new_loads := self.archive.unmerged(trades):
            stale_days |= self._days_changed_by(new_loads.rows)
            self._note_stale(stale_days)
            self.archive.add(new_loads)
        if stale_days:
            self._recompute(stale_days, quotes)
            self._note_stale(())

    def read(self) -> DataFrame:
        """Return the trade count, venue count and mean USD price for each minute with trades."""
        return self.table.read().select(minute_label(), "n_trades", "n_venues", "price")

    def _note_stale(self, days: Collection[int]) -> None:
        self._stale_days.add(self._stale_days.latest()[0] + 1, {"days": sorted(days)})

    def _days_changed_by(self, new_trades: DataFrame) -> set[int]:
        """Collect the epoch days of new trades and rows they may replace (only 365 per year)."""
        archived = self.archive.table
        matched_trades = archived.read_as_written(
            archived.partitions_of(new_trades)
        ).join(new_trades.select("trade_id").distinct(), "trade_id", "left_semi")
        trades = filter_blendable(
            new_trades.unionByName(matched_trades, allowMissingColumns=True)
        )
        return {row.day for row in trades.select(DAY.of("ts")).distinct().collect()}

    def _recompute(self, days: set[int], quotes: DataFrame) -> None:
        start, end = min(days), max(days) + 1
        # The range predicate is pushed down, so scans skip the row groups of other dates.
        in_range = (col("ts") >= DAY.start(lit(start))) & (
            col("ts") < DAY.start(lit(end))
        )
        day_filter = in_range & DAY.of("ts").isin(days)
        archived = self.archive.table
        trades = archived.read(
            archived.partitions_of(archived.read_as_written().filter(day_filter))
        )
        quotes = quotes.filter(
            col("epoch_s").between(start * DAY.seconds, end * DAY.seconds - 1)
        )
        totals = bucket_totals(
            filter_blendable(trades.filter(day_filter)), by=["venue"]
        )
        prices = (
            usd_legs(totals, mean_rates(quotes))
            .groupBy("minute")
            .agg(
                F.sum("n_trades").alias("n_trades"),
                count_distinct("venue").alias("n_venues"),
                coalesce(F.sum("usd_sum"), lit(0.0)).alias("usd_sum"),
            )
            .select("minute", "n_trades", "n_venues", blended_price())
        )
        day_start_minutes = [[day * DAY.seconds // MINUTE.seconds] for day in days]
        affected_partitions = self.table.partitions_of(
            create_literal_df(quotes.sparkSession, day_start_minutes, "minute bigint")
        )
        # Partition numbers wrap around, so dates years apart may share a partition.
        unchanged = self.table.read(affected_partitions).filter(
            ~DAY.of_bucket(MINUTE).isin(days)
        )
        self.table.write(prices.unionByName(unchanged), replacing=affected_partitions)
