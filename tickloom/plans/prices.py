"""Queries for the blended USD price, its intermediate aggregates and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.time import HOUR, hour_label, minute_label
from tickloom.operators import prices
from tickloom.operators.trades import minute_and_hour_totals, latest_trades
from tickloom.plans import sql
from tickloom.sources.tables import load, read_landed_tables


def _load_trades_and_quotes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_landed_tables(spark, data_dir, "trades", "fx_minutes")


def bucket_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each currency's trade count and price sum by minute and by hour, across venues."""
    return minute_and_hour_totals(load(spark, data_dir, "trades"))


BUCKET_COUNT_SUM_SQL = f"""
WITH {sql.TRADES},
labelled AS (
    SELECT 'minute' AS grain, strftime(ts, '%Y-%m-%d %H:%M') AS bucket_label, * FROM blendable
    UNION ALL SELECT 'hour', strftime(ts, '%Y-%m-%d %H'), * FROM blendable
)
SELECT grain, currency, bucket_label, count(*) AS n_trades, sum(price) AS price_sum
FROM labelled GROUP BY ALL"""


def newest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10,000 trades per currency across venues, numbered newest first."""
    return latest_trades(load(spark, data_dir, "trades")).select(
        "currency",
        "row_no",
        "trade_id",
        "venue",
        "ts",
        hour_label(HOUR.of("ts")),
        "price",
    )


NEWEST_TRADES_SQL = f"""
WITH {sql.TRADES}
SELECT currency,
    row_number() OVER (
        PARTITION BY currency ORDER BY ts DESC, trade_id DESC, price DESC, venue DESC
    )::INT AS row_no,
    trade_id, venue, ts, strftime(ts, '%Y-%m-%d %H') AS hour_label, price
FROM blendable QUALIFY row_no <= 10000"""


def minute_usd_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each currency's per-minute price sum to USD, with nulls where the rate is missing."""
    legs = prices.trade_usd_legs(*_load_trades_and_quotes(spark, data_dir))
    return legs.select("currency", minute_label(), "n_trades", "ratio", "usd_sum")


MINUTE_USD_LEGS_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}
SELECT currency, {sql.MINUTE_LABEL}, count(*) AS n_trades, max(rate) AS ratio,
    sum(price * rate) AS usd_sum
FROM rated GROUP BY ALL"""


def minute_blended_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three currency legs into columns and compute the blended price per traded minute.

    A leg that is missing, has no rate or is NaN adds 0 to the sum, but its trades are counted.
    """
    pivoted_df = prices.pivot_legs_by_currency(
        *_load_trades_and_quotes(spark, data_dir)
    )
    return pivoted_df.select(minute_label(), *pivoted_df.drop("minute").columns)


MINUTE_BLENDED_PRICE_SQL = f"""
WITH {sql.TRADES},
rates AS (
    SELECT left(pair, 3) AS currency, date_trunc('minute', {sql.from_epoch("epoch_s")}) AS minute,
        avg(ratio) AS ratio
    FROM fx_minutes WHERE pair IN ('EURUSD', 'JPYUSD') GROUP BY ALL
),
legs AS (
    SELECT currency, minute, n,
        nullif(total * CASE WHEN currency = 'USD' THEN 1 ELSE ratio END, 'NaN'::DOUBLE) AS usd_sum
    FROM (
        SELECT currency, minute, count(*) AS n, sum(price) AS total
        FROM timed WHERE price IS NOT NULL GROUP BY ALL
    ) LEFT JOIN rates USING (currency, minute)
)
SELECT {sql.MINUTE_LABEL},
    coalesce(usd.n, 0) AS n_usd, coalesce(eur.n, 0) AS n_eur, coalesce(jpy.n, 0) AS n_jpy,
    coalesce(usd.usd_sum, 0) AS sum_usd, coalesce(eur.usd_sum, 0) AS sum_eur,
    coalesce(jpy.usd_sum, 0) AS sum_jpy,
    (sum_usd + sum_eur + sum_jpy) / (n_usd + n_eur + n_jpy) AS price
FROM (SELECT * FROM legs WHERE currency = 'USD') AS usd
FULL JOIN (SELECT * FROM legs WHERE currency = 'EUR') AS eur USING (minute)
FULL JOIN (SELECT * FROM legs WHERE currency = 'JPY') AS jpy USING (minute)"""


def blended_price_rated_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minute price two ways: dropping trades with no rate, and zero-filling them."""
    return prices.blend(
        prices.trade_usd_legs(*_load_trades_and_quotes(spark, data_dir))
    ).select(
        minute_label(),
        (col("n_trades") - col("n_unrated")).alias("n_rated"),
        "n_unrated",
        prices.blended_price("drop"),
        prices.blended_price("zero").alias("zero_filled_price"),
    )


BLENDED_PRICE_RATED_ONLY_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}
SELECT {sql.MINUTE_LABEL}, count(rate) AS n_rated, count(*) - count(rate) AS n_unrated,
    avg(rated.price * rate) AS price, avg(rated.price * coalesce(rate, 0)) AS zero_filled_price
FROM rated GROUP BY minute"""


def blended_price_fallback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minute price, filling missing minute rates with other providers' hourly rates.

    Trades with neither rate are excluded from the price.
    """
    legs = prices.trade_usd_legs(*_load_trades_and_quotes(spark, data_dir))
    return prices.blend_with_fallback(legs, load(spark, data_dir, "fx_hourly")).select(
        minute_label(),
        "n_trades",
        "n_fallback",
        "n_unrated",
        prices.blended_price("drop"),
    )


BLENDED_PRICE_FALLBACK_RATES_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}, {sql.quotes_cte("fx_hourly", "hourly_quotes")},
hour_rates AS (SELECT currency, hour, avg(ratio) AS hour_rate FROM hourly_quotes GROUP BY ALL)
SELECT {sql.MINUTE_LABEL}, count(*) AS n_trades,
    count(hour_rate) FILTER (rate IS NULL) AS n_fallback,
    count(*) - count(coalesce(rate, hour_rate)) AS n_unrated,
    avg(price * coalesce(rate, hour_rate)) AS price
FROM rated LEFT JOIN hour_rates USING (currency, hour) GROUP BY minute"""


def minute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) and unweighted mean per minute, in USD."""
    vwap_df = prices.volume_weighted_price(*_load_trades_and_quotes(spark, data_dir))
    return vwap_df.select(minute_label(), "n_trades", "volume", "vwap", "mean_price")


MINUTE_VWAP_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES}
SELECT {sql.MINUTE_LABEL}, count(*) AS n_trades, sum(abs(amount)) AS volume,
    sum(price * rate * abs(amount)) / volume AS vwap, avg(price * rate) AS mean_price
FROM rated WHERE rate IS NOT NULL AND isfinite(amount) AND amount <> 0 GROUP BY minute"""


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the blended price by hour, day, month and overall, weighting trades equally."""
    return prices.roll_up(
        prices.trade_usd_legs(*_load_trades_and_quotes(spark, data_dir))
    )


PRICE_ROLLUP_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES},
labelled AS (
    SELECT 'hour' AS grain, strftime(ts, '%Y-%m-%d %H') AS period_label, price, rate FROM rated
    UNION ALL SELECT 'day', strftime(ts, '%Y-%m-%d'), price, rate FROM rated
    UNION ALL SELECT 'month', strftime(ts, '%Y-%m'), price, rate FROM rated
    UNION ALL SELECT 'all', 'all', price, rate FROM rated
)
SELECT grain, period_label, count(*) AS n_trades, count(*) - count(rate) AS n_unrated,
    avg(price * coalesce(rate, 0)) AS price
FROM labelled GROUP BY ALL"""


def currency_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly premium of the EUR and JPY prices over the USD price, as a ratio."""
    return prices.premiums(*_load_trades_and_quotes(spark, data_dir))


CURRENCY_PREMIUM_SQL = f"""
WITH {sql.TRADES}, {sql.quotes_cte()},
means AS (SELECT currency, hour, avg(price) AS price FROM positive GROUP BY ALL),
rates AS (SELECT currency, hour, avg(ratio) AS market_ratio FROM quotes GROUP BY ALL)
SELECT currency, hour AS hour_start, usd_price / price AS implied_ratio, market_ratio,
    market_ratio / implied_ratio AS premium_factor
FROM means
JOIN (SELECT hour, price AS usd_price FROM means WHERE currency = 'USD') USING (hour)
LEFT JOIN rates USING (currency, hour)
WHERE currency IN ('EUR', 'JPY')"""
