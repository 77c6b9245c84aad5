"""Queries for per-venue trading metrics and each venue's influence on the blended price."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import venues
from tickloom.plans import sql
from tickloom.sources.tables import load, read_landed_tables


def venue_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly open, high, low, close and volume (OHLCV) candles per venue and currency."""
    return venues.candles(load(spark, data_dir, "trades"))


VENUE_CANDLES_SQL = f"""
WITH {sql.TRADES}
SELECT venue, currency, hour AS hour_start,
    first(price ORDER BY ts, trade_id, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY ts, trade_id, price) AS close_price,
    count(*) AS n_trades, coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS volume
FROM positive GROUP BY ALL"""


def venue_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced venues and their spread per minute and currency."""
    return venues.price_spreads(load(spark, data_dir, "trades"))


VENUE_PRICE_SPREAD_SQL = f"""
WITH {sql.TRADES},
closes AS (
    SELECT currency, minute, venue, last(price ORDER BY ts, trade_id, price) AS price
    FROM positive GROUP BY ALL
)
SELECT currency, {sql.MINUTE_LABEL}, count(*) AS n_venues,
    first(venue ORDER BY price, venue) AS low_venue, min(price) AS low_price,
    first(venue ORDER BY price DESC, venue) AS high_venue, max(price) AS high_price,
    max(price) - min(price) AS spread
FROM closes GROUP BY currency, minute HAVING n_venues >= 2"""


def venue_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's daily volume share and trade share (its weight in the blended price)."""
    return venues.daily_shares(load(spark, data_dir, "trades"))


VENUE_VOLUME_SHARE_SQL = f"""
WITH {sql.TRADES},
days AS (
    SELECT ts::DATE AS trade_date, venue, count(*) AS n_trades,
        coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS volume
    FROM blendable GROUP BY ALL
)
SELECT *, n_trades / sum(n_trades) OVER same_day AS trade_share,
    volume / nullif(sum(volume) OVER same_day, 0) AS volume_share,
    rank() OVER (same_day ORDER BY n_trades DESC)::INT AS venue_rank
FROM days WINDOW same_day AS (PARTITION BY trade_date)"""


def venue_price_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each venue's daily leave-one-out effect on the minute price, to detect bias."""
    return venues.price_influence(
        *read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    )


VENUE_PRICE_INFLUENCE_SQL = f"""
WITH {sql.TRADES}, {sql.RATED_TRADES},
shares AS (
    SELECT minute, venue, count(*) AS n, sum(price * rate) AS total
    FROM rated WHERE price > 0 AND rate > 0 GROUP BY ALL
),
factors AS (
    SELECT minute, venue,
        (sum(total) OVER everyone / sum(n) OVER everyone)
            / (sum(total) OVER the_rest / sum(n) OVER the_rest) AS factor
    FROM shares
    WINDOW everyone AS (PARTITION BY minute), the_rest AS (
        everyone ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT minute::DATE AS trade_date, venue, count(*) AS n_minutes, {sql.FACTOR_STATS}
FROM factors WHERE factor IS NOT NULL GROUP BY ALL"""


def venue_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a venue's consecutive trades."""
    return venues.find_outages(load(spark, data_dir, "trades"))


VENUE_OUTAGES_SQL = f"""
WITH {sql.TRADES}
SELECT venue, lag(ts) OVER (PARTITION BY venue ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM timed QUALIFY gap_seconds > 3600"""


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility and maximum drawdown per venue, currency and day.

    Both are based on five-minute closing prices.
    """
    return venues.daily_risk(load(spark, data_dir, "trades"))


DAILY_VOLATILITY_SQL = f"""
WITH {sql.TRADES},
closes AS (
    SELECT venue, currency, ts::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTE, ts) AS slot,
        last(price ORDER BY ts, trade_id, price) AS price
    FROM positive GROUP BY ALL
),
moves AS (
    SELECT *, lag(price) OVER day_so_far AS previous, max(price) OVER day_so_far AS peak
    FROM closes WINDOW day_so_far AS (PARTITION BY venue, currency, trade_date ORDER BY slot)
)
SELECT venue, currency, trade_date, count(*) AS n_closes,
    sqrt(sum(ln(price / previous) ** 2)) AS volatility, max(1 - price / peak) AS max_drawdown
FROM moves GROUP BY ALL HAVING n_closes >= 2"""


def venue_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate venue returns at lags of up to 15 minutes to identify which venues lead."""
    return venues.lead_lag(load(spark, data_dir, "trades"))


VENUE_LEAD_LAG_SQL = f"""
WITH {sql.TRADES},
closes AS (
    SELECT venue, currency, time_bucket(INTERVAL 5 MINUTE, ts) AS slot,
        last(price ORDER BY ts, trade_id, price) AS price
    FROM positive GROUP BY ALL
),
moves AS (
    SELECT venue, currency, now.slot, ln(now.price / before.price) AS move
    FROM closes AS now JOIN closes AS before USING (venue, currency)
    WHERE now.slot = before.slot + INTERVAL 5 MINUTE
        AND now.price BETWEEN before.price / 2 AND before.price * 2
)
SELECT x.currency, x.venue AS leader, y.venue AS follower, lag_minutes, count(*) AS n_matches,
    CASE WHEN count(DISTINCT x.move) > 1 AND count(DISTINCT y.move) > 1
        THEN corr(x.move, y.move) END AS correlation
FROM (SELECT *, unnest([0, 5, 10, 15]) AS lag_minutes FROM moves) AS x
JOIN moves AS y ON y.currency = x.currency AND y.slot = x.slot + to_minutes(lag_minutes)
WHERE x.venue <> y.venue GROUP BY 1, 2, 3, 4"""


def approx_active_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded minutes per venue and currency, with error well under 5 percent."""
    return venues.active_minutes(load(spark, data_dir, "trades"))
