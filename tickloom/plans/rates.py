"""Exchange rate queries: upsampling, gap detection and gap filling."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.time import minute_label
from tickloom.jobs.prepare import run_daily_rates_to_hourly, run_hourly_rates_to_minutes
from tickloom.operators.prices import legs_at_held_rates, provider_differences
from tickloom.operators.rates import convert_at_last_known_rate, rate_gaps
from tickloom.plans import sql
from tickloom.sources.tables import read_landed_tables, table_path
from tickloom.workspace import new_scratch_path


def daily_rates_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample each point in the rate documents to 24 hourly rows, starting at its timestamp."""
    scratch_dir = new_scratch_path(spark, "hourly-rates")
    documents_path = table_path(data_dir, "fx_documents")
    return run_daily_rates_to_hourly(
        spark, documents_path, f"{scratch_dir}/rates", f"{scratch_dir}/unreadable"
    )


DAILY_RATES_TO_HOURLY_SQL = f"""
WITH {sql.RATE_POINTS}
SELECT document_id, point_no, floor(millis / 1000)::BIGINT + 3600 * unnest(range(24)) AS epoch_s,
    pair, ratio
FROM rate_points"""


def hourly_rates_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample each hourly rate to 60 per-minute rows for the minute market job's rate files."""
    scratch_dir = new_scratch_path(spark, "minute-rates")
    return run_hourly_rates_to_minutes(
        spark, table_path(data_dir, "fx_hourly"), scratch_dir
    )


HOURLY_RATES_TO_MINUTES_SQL = """
SELECT pair, epoch_s + 60 * unnest(range(60)) AS epoch_s, ratio
FROM fx_hourly WHERE fx_hourly.epoch_s >= 0 AND fx_hourly.epoch_s < 1e10"""


def legs_from_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert per-minute EUR and JPY price sums to USD using hourly rates valid for 60 minutes."""
    legs = legs_at_held_rates(
        *read_landed_tables(spark, data_dir, "trades", "fx_hourly")
    )
    return legs.select(
        "currency", minute_label(), "n_trades", "n_rates", "ratio", "usd_sum"
    )


LEGS_FROM_HOURLY_RATES_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte("fx_hourly")},
repeated AS (SELECT currency, minute + to_minutes(unnest(range(60))) AS minute, ratio FROM quotes),
rates AS (
    SELECT currency, minute, count(*) AS n_rates, avg(ratio) AS ratio FROM repeated GROUP BY ALL
)
SELECT currency, {sql.MINUTE_LABEL}, count(*) AS n_trades, coalesce(max(n_rates), 0) AS n_rates,
    max(ratio) AS ratio, sum(price * rates.ratio) AS usd_sum
FROM blendable LEFT JOIN rates USING (currency, minute)
WHERE currency <> 'USD' GROUP BY currency, minute"""


def rate_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each currency pair's minute rates and count the unconverted trades per gap."""
    return rate_gaps(*read_landed_tables(spark, data_dir, "fx_minutes", "trades"))


RATE_GAP_RUNS_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte()},
gaps AS (
    SELECT pair, currency, minute + INTERVAL 1 MINUTE AS gap_start,
        lead(minute) OVER (PARTITION BY pair ORDER BY minute) AS gap_end
    FROM (SELECT DISTINCT pair, currency, minute FROM quotes WHERE plausible)
    QUALIFY gap_end > gap_start
)
SELECT pair, gap_start, gap_end, date_diff('minute', gap_start, gap_end) AS n_minutes,
    count(trade_id) AS n_trades
FROM gaps
LEFT JOIN blendable ON blendable.currency = gaps.currency AND ts >= gap_start AND ts < gap_end
GROUP BY ALL"""


def trades_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert EUR and JPY trades to USD with an as-of join to the rates, with no rate age limit."""
    converted_df = convert_at_last_known_rate(
        *read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    )
    return converted_df.select(
        "trade_id", "currency", "ts", "price", "rate_epoch_s", "usd_price"
    )


TRADES_LAST_KNOWN_RATE_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte()},
rates AS (
    SELECT currency, epoch_s, {sql.from_epoch("epoch_s")} AS known_at, avg(ratio) AS ratio
    FROM quotes WHERE plausible GROUP BY ALL
)
SELECT trade_id, blendable.currency, ts, price, epoch_s AS rate_epoch_s, price * ratio AS usd_price
FROM blendable ASOF LEFT JOIN rates ON blendable.currency = rates.currency AND ts >= known_at
WHERE blendable.currency <> 'USD'"""


def rate_provider_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily deviation of hourly from minute rates, to assess them as a fallback."""
    return provider_differences(
        *read_landed_tables(spark, data_dir, "fx_minutes", "fx_hourly")
    )


RATE_PROVIDER_DIFFERENCES_SQL = f"""
WITH {sql.quotes_cte()}, {sql.quotes_cte("fx_hourly", "hourly_quotes")},
own AS (
    SELECT pair, hour, avg(ratio) AS ratio FROM quotes WHERE plausible AND ratio > 0 GROUP BY ALL
),
other AS (SELECT pair, hour, avg(ratio) AS ratio FROM hourly_quotes WHERE ratio > 0 GROUP BY ALL),
hours AS (
    SELECT pair, hour, other.ratio / own.ratio AS factor FROM own JOIN other USING (pair, hour)
)
SELECT pair, hour::DATE AS rate_date, count(*) AS n_hours, {sql.FACTOR_STATS}
FROM hours GROUP BY ALL"""
