"""Table maintenance queries: incremental merges, a resumable backfill and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_sub, desc, lit, struct

from tickloom.jobs.backfill import PriceBackfill
from tickloom.jobs.history import PriceHistory
from tickloom.jobs.incremental import (
    TRADE_LOAD_KEYS,
    MinutePrices,
    RateHistory,
    SeriesHistory,
    TradeArchive,
)
from tickloom.jobs.prediction import run_compaction
from tickloom.operators.lateness import load_revisions
from tickloom.plans import sql
from tickloom.sources.tables import load, read_landed_tables, table_path
from tickloom.workspace import materialize, new_scratch_path

NEW_LOAD_DAYS = 7
LATER_DELIVERIES = 10


def _split_deliveries(df: DataFrame, *key_cols: str) -> list[DataFrame]:
    """Split rows into earlier deliveries and the last ``LATER_DELIVERIES``, by ``key_cols``."""
    delivery_key = struct(*key_cols)
    sorted_keys = (
        df.select(delivery_key.alias("later")).distinct().orderBy(desc("later"))
    )
    latest_keys = broadcast(materialize(sorted_keys.limit(LATER_DELIVERIES)))
    return [
        df.join(latest_keys, delivery_key == col("later"), how)
        for how in ("left_anti", "left_semi")
    ]


def minute_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute prices from older loads, upsert the last week's, and report the merge actions.

    Late trades update their event-time minutes, so the result matches a full rebuild.
    """
    trades, quotes = read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    latest_load_date = lit(trades.agg(F.max("loaded_on")).first()[0]).cast("date")
    is_new = col("loaded_on") > date_sub(latest_load_date, NEW_LOAD_DAYS)
    prices = MinutePrices(spark, new_scratch_path(spark, "minute-prices"))
    prices.merge(trades.filter(~is_new), quotes)
    old_version = prices.table.version
    prices.merge(trades.filter(is_new), quotes)
    return prices.read(since_version=old_version)


MINUTE_PRICE_UPSERT_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES},
aged AS (SELECT *, (SELECT max(loaded_on) FROM trades) - loaded_on < 7 AS is_new FROM rated)
SELECT {sql.MINUTE_LABEL}, count(*) AS n_trades, avg(price * coalesce(rate, 0)) AS price,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM aged GROUP BY minute"""


def late_load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize minute price revisions by load delay in days, to show when prices become final."""
    return load_revisions(*read_landed_tables(spark, data_dir, "trades", "fx_minutes"))


LATE_LOAD_REVISIONS_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES},
loads AS (
    SELECT minute, loaded_on - ts::DATE AS days_late, count(*) OVER same_load AS n,
        avg(price * rate) OVER (so_far RANGE UNBOUNDED PRECEDING) / avg(price * rate) OVER (
            so_far RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS factor
    FROM rated WHERE price > 0 AND rate > 0
    WINDOW same_load AS (PARTITION BY minute, loaded_on),
        so_far AS (PARTITION BY minute ORDER BY loaded_on - ts::DATE)
    QUALIFY row_number() OVER same_load = 1
)
SELECT days_late, sum(n)::BIGINT AS n_trades, count(*) - count(factor) AS n_new_minutes,
    count(factor) AS n_revised_minutes, {sql.FACTOR_STATS}
FROM loads GROUP BY days_late"""


def price_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial minute price backfill, resume it, and return one row per completed date."""
    trades, quotes = read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    scratch_dir = new_scratch_path(spark, "price-backfill")
    PriceBackfill(spark, scratch_dir).run(trades, quotes, max_steps=1)
    resumed_job = PriceBackfill(spark, scratch_dir)
    resumed_job.run(trades, quotes)
    return resumed_job.finished_dates()


PRICE_BACKFILL_RESUME_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}
SELECT minute::DATE AS trade_date, count(*) AS n_minutes, sum(n_trades)::BIGINT AS n_trades,
    avg(price) AS mean_price
FROM minute_prices GROUP BY 1"""


def series_refetch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge repeated and overlapping series downloads, keeping the latest fetch of each point."""
    history = SeriesHistory(spark, new_scratch_path(spark, "series-history"))
    for batch_df in _split_deliveries(
        load(spark, data_dir, "series_payloads"), "fetch_id"
    ):
        history.merge(batch_df)
    return history.read()


SERIES_REFETCH_MERGE_SQL = f"""
WITH {sql.SERIES_POINTS}
SELECT data_key, epoch_ms, series_value, fetch_id, count(*) OVER same_point AS n_seen
FROM series_points WHERE series_value IS NOT NULL
WINDOW same_point AS (PARTITION BY data_key, epoch_ms)
QUALIFY row_number() OVER (same_point ORDER BY fetched_at DESC, fetch_id DESC, point_no DESC) = 1"""


def rate_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping rate documents, keeping the latest revision per currency pair and date."""
    history = RateHistory(spark, new_scratch_path(spark, "rate-history"))
    for batch_df in _split_deliveries(
        load(spark, data_dir, "fx_documents"), "document_id"
    ):
        history.merge(batch_df)
    return history.read()


RATE_HISTORY_MERGE_SQL = f"""
WITH {sql.RATE_POINTS},
dated AS (
    SELECT *, DATE '1970-01-01' + (millis // 86400000)::INT AS rate_date
    FROM rate_points WHERE millis >= 0 AND millis < 1e13 AND ratio IS NOT NULL
)
SELECT pair, rate_date, ratio, document_id, count(DISTINCT ratio) OVER same_day AS n_versions
FROM dated
WINDOW same_day AS (PARTITION BY pair, rate_date)
QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC, document_id DESC, point_no DESC) = 1
"""


def trade_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily loads into a deduplicated archive, keeping each trade's last loaded version."""
    archive = TradeArchive(spark, new_scratch_path(spark, "trade-archive"))
    for batch_df in _split_deliveries(
        load(spark, data_dir, "trades"), *TRADE_LOAD_KEYS
    ):
        archive.merge(batch_df)
    return archive.read()


TRADE_ARCHIVE_DEDUP_SQL = f"""
SELECT * REPLACE ({sql.utc("ts")} AS ts), count(*) OVER copies AS n_copies
FROM trades
WINDOW copies AS (PARTITION BY trade_id)
QUALIFY row_number() OVER (copies ORDER BY {sql.LATEST_LOAD_ORDER}) = 1"""


def venue_tables_to_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute prices from archived trades in two runs, splitting the last load across them."""
    trades, quotes = read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    scratch_dir = new_scratch_path(spark, "price-history")
    for batch_df in _split_deliveries(trades, *TRADE_LOAD_KEYS):
        PriceHistory(spark, scratch_dir).merge(batch_df, quotes)
    return PriceHistory(spark, scratch_dir).read()


VENUE_TABLES_TO_PRICE_HISTORY_SQL = f"""
WITH archive AS ({TRADE_ARCHIVE_DEDUP_SQL}),
blendable AS (
    SELECT *, date_trunc('minute', ts) AS minute
    FROM archive WHERE currency IN ('USD', 'EUR', 'JPY') AND ts IS NOT NULL AND isfinite(price)
), {sql.RATED_TRADES}
SELECT {sql.MINUTE_LABEL}, count(*) AS n_trades, count(DISTINCT venue) AS n_venues,
    avg(price * coalesce(rate, 0)) AS price
FROM rated GROUP BY minute"""


def result_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the minute table's appended runs, keeping the latest row for each valid minute."""
    scratch_dir = new_scratch_path(spark, "model-input")
    return run_compaction(spark, table_path(data_dir, "model_rows"), scratch_dir)


RESULT_FOLDER_COMPACTION_SQL = f"""
WITH {sql.EXAMPLES}
SELECT minute_text AS minute_label, row_id, dominance, cap, price,
    count(*) OVER (PARTITION BY ts) AS n_rows
FROM minute_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY ts)"""
