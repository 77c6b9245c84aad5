"""Queries for price trends, smoothing, outlier detection and robust statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.features import example_time, build_examples, with_epoch
from tickloom.operators import clipping, robust, trends
from tickloom.plans import sql
from tickloom.sources.tables import load


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour and one-day moving average trade prices per currency and traded minute."""
    return trends.moving_averages(load(spark, data_dir, "trades"))


MOVING_AVERAGE_PRICE_SQL = f"""
WITH {sql.TRADES},
minutes AS (SELECT currency, minute, count(*) AS n, sum(price) AS total FROM positive GROUP BY ALL)
SELECT currency, {sql.MINUTE_LABEL}, total / n AS price,
    sum(total) OVER last_hour / sum(n) OVER last_hour AS hour_mean,
    sum(total) OVER last_day / sum(n) OVER last_day AS day_mean
FROM minutes
WINDOW last_hour AS (PARTITION BY currency ORDER BY minute RANGE INTERVAL 59 MINUTE PRECEDING),
    last_day AS (PARTITION BY currency ORDER BY minute RANGE INTERVAL 1439 MINUTE PRECEDING)"""


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each currency's minute price, as a simple one-step-ahead forecast.

    Starting from the first trade, each traded minute has weight 0.1 and the previous smoothed
    value has weight 0.9.
    """
    return trends.smoothed_prices(load(spark, data_dir, "trades"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the price history to at most 1,000 time buckets, preserving highs and lows."""
    return trends.downsample_for_chart(with_epoch(load(spark, data_dir, "model_rows")))


CHART_DOWNSAMPLE_SQL = f"""
WITH {sql.EXAMPLES},
points AS (SELECT *, epoch_s // 60 AS m FROM minute_rows WHERE isfinite(price)),
sliced AS (
    SELECT *, 1000 * (m - min(m) OVER ()) // (max(m) OVER () - min(m) OVER () + 1) AS slice_no
    FROM points
)
SELECT slice_no::INT AS slice_no, count(*) AS n_rows,
    min(ts) AS first_ts, first(price ORDER BY ts, row_id) AS first_price,
    max(ts) AS last_ts, last(price ORDER BY ts, row_id) AS last_price,
    min(price) AS low_price, max(price) AS high_price
FROM sliced GROUP BY 1"""


def outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced at more than twice or less than half the exact hourly median."""
    return robust.find_outliers(load(spark, data_dir, "trades"))


OUTLIER_TRADES_SQL = f"""
WITH {sql.TRADES},
medians AS (
    SELECT currency, hour, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL
)
SELECT trade_id, venue, currency, ts, price, median_price
FROM priced JOIN medians USING (currency, hour)
WHERE price > 2 * median_price OR price < median_price / 2"""


def implausible_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model rows over 5 percent off the price their dominance and market cap imply that day.

    This catches prices biased low by a missing rate before they are used for training.
    """
    outliers_df = robust.implausible_prices(
        build_examples(load(spark, data_dir, "model_rows"))
    )
    return outliers_df.select("row_id", example_time(), "price", "expected_price")


IMPLAUSIBLE_MODEL_ROWS_SQL = f"""
WITH {sql.EXAMPLES},
valued AS (
    SELECT *, ts::DATE AS day, dominance * cap AS value
    FROM examples WHERE dominance * cap > 0 AND isfinite(dominance * cap)
),
medians AS (
    SELECT day, list(price / value ORDER BY price / value)[(count(*) + 1) // 2] AS unit_price
    FROM valued GROUP BY day
)
SELECT row_id, ts, price, unit_price * value AS expected_price
FROM valued JOIN medians USING (day)
WHERE abs(price - expected_price) > 0.05::DOUBLE * abs(expected_price)"""


def clipped_consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean price with up to ten iterations of sigma clipping.

    A trade is excluded if its deviation exceeds both three standard deviations and 0.1 percent
    of the mean.
    """
    return clipping.clipped_means(load(spark, data_dir, "trades"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p1, p50 and p99 prices per currency and day, within 0.01 percent rank error."""
    return robust.daily_quantiles(load(spark, data_dir, "trades"))
