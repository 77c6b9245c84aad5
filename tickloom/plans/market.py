"""Market table queries that join the coin's USD price with its dominance and total market cap."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.time import HOUR, minute_label
from tickloom.jobs.chains import RawSources, run_raw_to_market
from tickloom.jobs.market import (
    run_hour_market_history,
    run_minute_market,
    run_recent_hour_market,
)
from tickloom.operators import market
from tickloom.operators.ordered import latest_rows
from tickloom.operators.prices import trade_usd_legs, usd_legs
from tickloom.operators.rates import forward_filled_rates
from tickloom.operators.robust import remove_outliers
from tickloom.operators.trades import (
    LAST_LOADED,
    filter_blendable,
    bucket_totals,
    positive,
)
from tickloom.plans import sql
from tickloom.sources.datasets import Datasets
from tickloom.sources.model_input import read_minute_market
from tickloom.sources.tables import read_landed_tables
from tickloom.sources.warehouse import Warehouse
from tickloom.workspace import materialize, new_scratch_path


def _load_legs_and_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        trade_usd_legs(*read_landed_tables(spark, data_dir, "trades", "fx_minutes")),
        market.minute_indicators(
            *read_landed_tables(spark, data_dir, "dominance", "market_cap")
        ),
    )


_ON_DOMINANCE_MINUTES = f"""
SELECT {sql.MINUTE_LABEL}, dominance, cap, price
FROM minute_pct LEFT JOIN minute_cap USING (minute) LEFT JOIN minute_prices USING (minute)"""


def minute_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minute market job on the tick lines and read back the published table.

    Each minute with a dominance data point has its mean dominance, mean market cap and the mean
    USD price of its USD, EUR and JPY trades. Trades with no FX rate for their minute count as 0.
    """
    output_dir = f"{new_scratch_path(spark, 'minute-market')}/result"
    run_minute_market(spark, Datasets.landed(data_dir), output_dir)
    return read_minute_market(spark, output_dir)


MINUTE_MARKET_JOB_SQL = f"""
WITH {sql.TICKS}, blendable AS (SELECT * FROM ticks), {sql.RATED_TRADES}, {sql.SERIES}
{_ON_DOMINANCE_MINUTES}"""


def minute_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute market table directly from the warehouse trades, without writing output."""
    return market.minute_market(*_load_legs_and_indicators(spark, data_dir))


MINUTE_MARKET_TABLE_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}, {sql.SERIES}
{_ON_DOMINANCE_MINUTES}"""


def cleaned_minute_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute market table, correcting for duplicates, outliers and missing FX rates.

    Reloaded trades are deduplicated, prices far from the hourly median are dropped, and missing
    rates are forward-filled instead of pricing the affected trades at 0.
    """
    trades, quotes, *series = read_landed_tables(
        spark, data_dir, "trades", "fx_minutes", "dominance", "market_cap"
    )
    deduplicated_trades = positive(
        filter_blendable(latest_rows(trades, ["trade_id"], LAST_LOADED))
    )
    prices = materialize(deduplicated_trades.select("currency", "ts", "price"))
    totals = materialize(bucket_totals(remove_outliers(prices)))
    legs = usd_legs(totals, forward_filled_rates(quotes, totals))
    return market.minute_market(
        legs, market.minute_indicators(*series), missing_rate="drop"
    )


CLEANED_MINUTE_MARKET_TABLE_SQL = f"""
WITH {sql.quotes_cte()}, {sql.SERIES},
archive AS (
    SELECT currency, price, date_trunc('minute', {sql.utc("ts")}) AS minute FROM trades
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {sql.LATEST_LOAD_ORDER}) = 1
),
compared AS (
    SELECT *,
        quantile_disc(price, 0.5) OVER (PARTITION BY currency, date_trunc('hour', minute)) AS mid
    FROM archive WHERE currency IN ('USD', 'EUR', 'JPY') AND isfinite(price) AND price > 0
),
rates AS (SELECT currency, minute, avg(ratio) AS ratio FROM quotes WHERE plausible GROUP BY ALL),
minute_prices AS (
    SELECT minute, avg(price * CASE WHEN currency = 'USD' THEN 1 ELSE ratio END) AS price
    FROM compared ASOF LEFT JOIN rates USING (currency, minute)
    WHERE compared.price BETWEEN mid / 2 AND mid * 2 GROUP BY minute
)
{_ON_DOMINANCE_MINUTES}"""


def dense_minute_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per minute over the dominance series' time range, forward-filling gaps."""
    return market.dense_minute_market(*_load_legs_and_indicators(spark, data_dir))


DENSE_MINUTE_MARKET_TABLE_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}, {sql.SERIES},
grid AS (
    SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS moment
    FROM minute_pct
)
SELECT strftime(moment, '%Y-%m-%d %H:%M') AS minute_label, dominance, cap, price,
    CASE WHEN minute_prices.minute = moment THEN n_trades ELSE 0 END AS n_trades
FROM grid
ASOF LEFT JOIN minute_pct ON moment >= minute_pct.minute
ASOF LEFT JOIN minute_cap ON moment >= minute_cap.minute
ASOF LEFT JOIN minute_prices ON moment >= minute_prices.minute"""


def raw_sources_to_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute market table from raw exports, tick lines, rate documents and downloads.

    A daily FX rate is valid for 1,440 minutes; overlapping rates are averaged.
    """
    scratch_dir = new_scratch_path(spark, "raw-to-market")
    return run_raw_to_market(spark, RawSources.landed(data_dir), scratch_dir)


RAW_SOURCES_TO_MARKET_TABLE_SQL = f"""
WITH {sql.TICKS}, {sql.VENDOR_TRADES}, {sql.RATE_POINTS}, {sql.SERIES_POINTS},
all_trades AS (
    SELECT currency, floor(whole_seconds / 60) AS minute_no, price FROM ticks
    UNION ALL
    SELECT 'USD', floor(millis / 60000), trim(price_text)::DOUBLE FROM vendor
),
rates AS (
    SELECT currency, minute_no, avg(ratio) AS ratio
    FROM (SELECT DISTINCT currency, minute_no FROM all_trades)
    JOIN rate_points ON pair = currency || 'USD'
        AND minute_no BETWEEN floor(millis / 60000) AND floor(millis / 60000) + 1439
    GROUP BY ALL
),
prices AS (
    SELECT minute_no,
        avg(price * CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(ratio, 0) END) AS price
    FROM all_trades LEFT JOIN rates USING (currency, minute_no) GROUP BY minute_no
),
indicators AS (
    SELECT floor(epoch_ms / 60000) AS minute_no,
        avg(series_value) FILTER (data_key = 'coin') AS dominance,
        avg(series_value) FILTER (data_key = 'market_cap_by_available_supply') AS cap
    FROM series_points GROUP BY 1
)
SELECT strftime({sql.from_epoch("minute_no * 60")}, '%Y-%m-%d %H:%M') AS minute_label,
    dominance, cap, price
FROM indicators LEFT JOIN prices USING (minute_no) WHERE dominance IS NOT NULL"""


def hourly_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and preview the hourly market table from the latest 10,000 trades per currency.

    Hourly FX rates are not averaged, so each hour fans out to one row per combination of rates.
    """
    return run_recent_hour_market(spark, Warehouse.landed(data_dir), store=True)


HOURLY_MARKET_JOB_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte("fx_hourly")}, {sql.SERIES},
taken AS (
    SELECT * FROM blendable
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY ts DESC, trade_id DESC, price DESC)
        <= 10000
),
legs AS (
    SELECT currency, hour, n, total * CASE WHEN currency = 'USD' THEN 1 ELSE ratio END AS usd_sum
    FROM (SELECT currency, hour, count(*) AS n, sum(price) AS total FROM taken GROUP BY ALL)
    LEFT JOIN quotes USING (currency, hour)
)
SELECT hour AS hour_start,
    (coalesce(usd.usd_sum, 0) + coalesce(eur.usd_sum, 0) + coalesce(jpy.usd_sum, 0))
        / (coalesce(usd.n, 0) + coalesce(eur.n, 0) + coalesce(jpy.n, 0)) AS price,
    dominance, cap
FROM (SELECT * FROM legs WHERE currency = 'USD') AS usd
FULL JOIN (SELECT * FROM legs WHERE currency = 'EUR') AS eur USING (hour)
FULL JOIN (SELECT * FROM legs WHERE currency = 'JPY') AS jpy USING (hour)
LEFT JOIN hour_pairs USING (hour)"""


def hourly_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly market table from all trades at mean hourly FX rates; publish it as CSV."""
    scratch_dir = new_scratch_path(spark, "hour-market")
    return run_hour_market_history(spark, Warehouse.landed(data_dir), scratch_dir)


HOURLY_MARKET_HISTORY_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte("fx_hourly")}, {sql.SERIES},
rates AS (SELECT currency, hour, avg(ratio) AS ratio FROM quotes GROUP BY ALL),
prices AS (
    SELECT hour, count(*) AS n_trades,
        avg(price * CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(ratio, 0) END) AS price
    FROM blendable LEFT JOIN rates USING (currency, hour) GROUP BY hour
)
SELECT hour AS hour_start, n_trades, price, dominance, cap
FROM prices LEFT JOIN hour_pairs USING (hour)"""


def minute_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of both FX series, dominance and market cap for each minute with data."""
    tables = read_landed_tables(
        spark, data_dir, "fx_minutes", "dominance", "market_cap"
    )
    means = market.series_minute_means(*tables)
    return means.select("dataset", minute_label(), "n_points", "mean_value")


MINUTE_SERIES_MEANS_SQL = f"""
WITH {sql.quotes_cte()}, {sql.SERIES},
points AS (
    SELECT lower(pair) AS dataset, minute, ratio AS value FROM quotes WHERE plausible
    UNION ALL SELECT 'dominance', date_trunc('minute', ts), pct FROM pct_points
    UNION ALL SELECT 'cap', date_trunc('minute', ts), cap FROM cap_points
)
SELECT dataset, {sql.MINUTE_LABEL}, count(*) AS n_points, avg(value) AS mean_value
FROM points GROUP BY ALL"""


def hourly_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of dominance and market cap over points with matching timestamps."""
    means = market.paired_hour_indicators(
        *read_landed_tables(spark, data_dir, "dominance", "market_cap")
    )
    return means.select(HOUR.start(), "n_pairs", "dominance", "cap")


HOURLY_SERIES_MEANS_SQL = f"""
WITH {sql.SERIES}
SELECT hour AS hour_start, n_pairs, dominance, cap FROM hour_pairs"""
