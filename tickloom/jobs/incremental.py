"""Incrementally maintained tables.

Every merge is atomic, idempotent and independent of the order in which deliveries arrive. A
previously merged delivery that is resubmitted with different rows is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    unix_date,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import (
    DAY,
    epoch_day_to_date,
    is_epoch_seconds,
    minute_label,
)
from tickloom.operators.ordered import latest_rows
from tickloom.operators.prices import blend, blended_price, trade_usd_legs
from tickloom.operators.trades import LAST_LOADED
from tickloom.sinks.deliveries import NewDeliveries
from tickloom.sinks.table import StoredTable, by_month
from tickloom.sources.downloads import rate_points, series_points
from tickloom.sources.tables import SCHEMAS
from tickloom.workspace import materialize

# A trade delivery is one day's load for a single venue and currency.
TRADE_LOAD_KEYS = ("loaded_on", "venue", "currency")
# IDs increase over time, so a load touches few partitions. A full one is about 200 MB of Parquet.
TRADE_IDS_PER_PARTITION = 10_000_000
DAYS_PER_PARTITION = 365


class MinutePrices:
    """Blended price per traded minute, stored as sums so that late-arriving trades can be added."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "minute bigint, n_trades bigint, usd_sum double, first_merge int, last_merge int"
        self.table = StoredTable(spark, path, schema, by_month())

    def merge(self, trades: DataFrame, quotes: DataFrame) -> None:
        """Aggregate and upsert trades, skipping deliveries that were already merged."""
        merge_version = lit(self.table.version + 1)

        def aggregate_trades(new_trades: DataFrame) -> DataFrame:
            minutes = blend(trade_usd_legs(new_trades, quotes)).drop("n_unrated")
            return minutes.withColumns(
                {"first_merge": merge_version, "last_merge": merge_version}
            )

        self.table.upsert_once(trades, TRADE_LOAD_KEYS, aggregate_trades, self._combine)

    def read(self, since_version: int = 0) -> DataFrame:
        """Return all minutes, with ``merge_action`` marking changes after ``since_version``."""
        action = (
            when(col("last_merge") <= since_version, "kept")
            .when(col("first_merge") > since_version, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            minute_label(), "n_trades", blended_price(), action.alias("merge_action")
        )

    @staticmethod
    def _combine(minutes: DataFrame) -> DataFrame:
        return minutes.groupBy("minute").agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("usd_sum").alias("usd_sum"),
            F.min("first_merge").alias("first_merge"),
            F.max("last_merge").alias("last_merge"),
        )


class TradeArchive:
    """Deduplicated trades: the most recently loaded version of each, with its occurrence count.

    The table is merge-on-read: a merge writes only the incoming trades, and reads of the affected
    ID ranges combine them with existing rows until ``table.compact()`` runs. Do not change
    ``ids_per_partition`` for an existing archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_partition: int = TRADE_IDS_PER_PARTITION,
    ) -> None:
        schema = f"{SCHEMAS['trades']}, n_copies bigint"
        partition = floor_div("trade_id", ids_per_partition)
        self.table = StoredTable(spark, path, schema, partition, self._combine)

    def merge(self, trades: DataFrame) -> None:
        """Archive trades, skipping deliveries that were already merged."""
        if deliveries := self.unmerged(trades):
            self.add(deliveries)

    def unmerged(self, trades: DataFrame) -> NewDeliveries | None:
        """Return the deliveries in ``trades`` that have not been merged yet, if any."""
        trade_id = coalesce(
            "trade_id", raise_error("only trades with an id can be archived")
        )
        return self.table.unmerged(
            trades.withColumn("trade_id", trade_id), TRADE_LOAD_KEYS
        )

    def add(self, deliveries: NewDeliveries) -> None:
        """Deduplicate and write the deliveries returned by :meth:`unmerged`."""
        trades = deliveries.rows.withColumn("n_copies", lit(1))
        self.table.write(self._combine(trades), receipts=deliveries.receipts)

    def read(self) -> DataFrame:
        """Return the archived trades."""
        return self.table.read()

    @staticmethod
    def _combine(trades: DataFrame) -> DataFrame:
        return latest_rows(
            trades, ["trade_id"], LAST_LOADED, F.sum("n_copies").alias("n_copies")
        )


class SeriesHistory:
    """The most recently fetched non-null value for each series and timestamp."""

    _RANKING = ("fetched_at", "fetch_id", "point_no", "series_value")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "data_key string, epoch_ms bigint, series_value double, fetch_id bigint, "
            "n_seen bigint, fetched_at timestamp, point_no int"
        )
        partition = floor_div("epoch_ms", DAYS_PER_PARTITION * DAY.seconds * 1000)
        self.table = StoredTable(spark, path, schema, partition)

    def merge(self, payloads: DataFrame) -> None:
        """Upsert data points, skipping fetches that were already merged."""

        def extract_latest_points(new_payloads: DataFrame) -> DataFrame:
            points = series_points(new_payloads).filter(
                col("epoch_ms").isNotNull() & col("series_value").isNotNull()
            )
            return self._combine(points.withColumn("n_seen", lit(1)))

        self.table.upsert_once(
            payloads, ["fetch_id"], extract_latest_points, self._combine
        )

    def read(self) -> DataFrame:
        """Return the data points, each with its source fetch ID and occurrence count."""
        return self.table.read().drop("fetched_at", "point_no")

    def _combine(self, points: DataFrame) -> DataFrame:
        n_seen = F.sum("n_seen").alias("n_seen")
        return latest_rows(points, ["data_key", "epoch_ms"], self._RANKING, n_seen)


class RateHistory:
    """The rate from the latest document for each pair and date, with a count of distinct rates.

    Distinct counts are not additive, so a second table stores every distinct rate. Keeping the
    latest row is idempotent, so there is no need to track which documents have been merged.
    """

    _KEYS = ("pair", "rate_date")
    _RANKING = ("fetched_at", "document_id", "point_no")

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = "pair string, rate_date date, ratio double, document_id bigint"
        partition = floor_div(unix_date("rate_date"), DAYS_PER_PARTITION)
        self.versions = StoredTable(
            spark,
            f"{path}/versions",
            f"{columns}, fetched_at timestamp, point_no int",
            partition,
        )
        self.table = StoredTable(
            spark, f"{path}/daily", f"{columns}, n_versions bigint", partition
        )

    def merge(self, documents: DataFrame) -> None:
        """Upsert the rates in ``documents``. If interrupted, rerun with the same documents."""
        epoch_s = floor_div("epoch_ms", 1000)
        points = (
            rate_points(documents)
            .filter(is_epoch_seconds(epoch_s) & col("ratio").isNotNull())
            .withColumn("rate_date", epoch_day_to_date(DAY.of_epoch(epoch_s)))
        )
        updates = materialize(self._combine_versions(points))
        self.versions.upsert(updates, self._combine_versions)
        affected_partitions = self.versions.partitions_of(updates)
        daily = latest_rows(
            self.versions.read(affected_partitions),
            self._KEYS,
            (*self._RANKING, "ratio"),
            count("*").alias("n_versions"),
        )
        self.table.write(
            daily.drop("fetched_at", "point_no"), replacing=affected_partitions
        )

    def read(self) -> DataFrame:
        """Return the daily rates."""
        return self.table.read()

    def _combine_versions(self, points: DataFrame) -> DataFrame:
        return latest_rows(points, (*self._KEYS, "ratio"), self._RANKING)
