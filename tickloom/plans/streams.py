"""Queries that run each streaming job over all available feed data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.prediction import run_model_fit
from tickloom.models.store import load_latest_model
from tickloom.plans import sql
from tickloom.sources.tables import read_landed_tables, stream_landed_table, table_path
from tickloom.streaming.closed import ClosedMinutes, PriceSwings
from tickloom.streaming.market import LiveMarketTable, PriceScoring, TradeConversion
from tickloom.streaming.messages import FeedLanding, SequenceGaps, TradeDedup
from tickloom.streaming.totals import LatestPrices, MinuteTotals, SlidingVwap
from tickloom.workspace import new_scratch_path


def _read_stream(
    spark: SparkSession, data_dir: str, table: str = "feed_messages"
) -> DataFrame:
    return stream_landed_table(spark, table_path(data_dir, table), table)


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw feed message exactly once, adding the date it was received."""
    job = FeedLanding(spark, new_scratch_path(spark, "feed-landing"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_FEED_LANDING_SQL = f"""
WITH {sql.FEED_TRADES}
SELECT *, received_at::DATE AS received_date FROM messages"""


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades redelivered after reconnects, keeping the first message for each."""
    job = TradeDedup(spark, new_scratch_path(spark, "trade-dedup"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_TRADE_DEDUP_SQL = f"""
WITH {sql.FEED_TRADES}
SELECT channel_id, seq_no, msg_id, currency, ts, price, amount
FROM messages WHERE kind = 'trade' AND seq_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id, seq_no ORDER BY received_at, msg_id) = 1"""


def stream_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers per channel so they can be requested again."""
    job = SequenceGaps(spark, new_scratch_path(spark, "sequence-gaps"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_SEQUENCE_GAPS_SQL = """
SELECT channel_id, lag(seq_no) OVER (PARTITION BY channel_id ORDER BY seq_no) + 1 AS first_missing,
    seq_no - 1 AS last_missing, seq_no - first_missing AS n_missing
FROM feed_messages WHERE seq_no IS NOT NULL QUALIFY n_missing > 0"""


def stream_minute_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the trade count and price sum per currency and minute, with no lateness limit."""
    job = MinuteTotals(spark, new_scratch_path(spark, "minute-totals"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_MINUTE_COUNT_SUM_SQL = f"""
WITH {sql.FEED_TRADES}
SELECT currency, {sql.MINUTE_LABEL}, count(*) AS n_trades, sum(price) AS price_sum
FROM blendable GROUP BY ALL"""


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute totals finalized by a ten-minute watermark, excluding later arrivals."""
    job = ClosedMinutes(spark, new_scratch_path(spark, "closed-minutes"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_CLOSED_MINUTES_SQL = f"""
WITH {sql.FEED_TRADES},
on_time AS (SELECT * FROM blendable WHERE received_at BETWEEN ts AND ts + INTERVAL 600 SECOND)
SELECT currency, {sql.MINUTE_LABEL}, count(*) AS n_trades, sum(price) AS price_sum
FROM on_time WHERE minute + INTERVAL 660 SECOND <= (SELECT max(ts) FROM on_time) GROUP BY ALL"""


def stream_price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for finalized 15-minute windows whose minute price range exceeds 0.4 percent."""
    job = PriceSwings(spark, new_scratch_path(spark, "price-swings"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_PRICE_SWINGS_SQL = f"""
WITH {sql.FEED_TRADES},
on_time AS (
    SELECT * FROM blendable WHERE price > 0 AND received_at BETWEEN ts AND ts + INTERVAL 600 SECOND
),
windowed AS (
    SELECT currency, price,
        time_bucket(INTERVAL 5 MINUTE, minute) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT currency, minute, avg(price) AS price FROM on_time GROUP BY ALL)
)
SELECT currency, window_start, count(*) AS n_minutes, min(price) AS low_price,
    max(price) AS high_price
FROM windowed WHERE window_start + INTERVAL 25 MINUTE <= (SELECT max(ts) FROM on_time)
GROUP BY currency, window_start HAVING high_price > low_price * 1.004"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the VWAP per currency over 15-minute windows that slide every five minutes."""
    job = SlidingVwap(spark, new_scratch_path(spark, "sliding-vwap"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_SLIDING_VWAP_SQL = f"""
WITH {sql.FEED_TRADES},
windowed AS (
    SELECT currency, price, abs(amount) AS size,
        time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM blendable WHERE isfinite(amount) AND amount <> 0
)
SELECT currency, window_start, count(*) AS n_trades, sum(size) AS volume,
    sum(price * size) / sum(size) AS vwap
FROM windowed GROUP BY ALL"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's latest price by event time, so older messages cannot overwrite it."""
    job = LatestPrices(spark, new_scratch_path(spark, "latest-prices"))
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_LATEST_PRICE_SQL = f"""
WITH {sql.FEED_TRADES}
SELECT channel_id, currency, msg_id, ts, price, count(*) OVER ticker AS n_trades
FROM blendable
WINDOW ticker AS (PARTITION BY channel_id, currency)
QUALIFY row_number() OVER (ticker ORDER BY ts DESC, seq_no DESC NULLS LAST, msg_id DESC) = 1"""


def stream_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the market table from the feed, with one row per traded minute."""
    static_dfs = read_landed_tables(
        spark, data_dir, "fx_minutes", "dominance", "market_cap"
    )
    job = LiveMarketTable(spark, new_scratch_path(spark, "live-market"), *static_dfs)
    return job.catch_up(_read_stream(spark, data_dir))


STREAM_MARKET_TABLE_SQL = f"""
WITH {sql.FEED_TRADES}, {sql.RATED_TRADES}, {sql.SERIES}
SELECT {sql.MINUTE_LABEL}, n_trades, price, dominance, cap
FROM minute_prices LEFT JOIN minute_pct USING (minute) LEFT JOIN minute_cap USING (minute)"""


def stream_trade_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert EUR and JPY trades to USD with a stream-stream join; rates may also arrive late."""
    job = TradeConversion(spark, new_scratch_path(spark, "trade-conversion"))
    return job.catch_up(
        job.both(
            _read_stream(spark, data_dir), _read_stream(spark, data_dir, "fx_minutes")
        )
    )


STREAM_TRADE_RATE_JOIN_SQL = f"""
WITH {sql.FEED_TRADES}, {sql.quotes_cte()}
SELECT msg_id, currency, ts, count(*) AS n_rates, avg(price * ratio) AS usd_price
FROM blendable JOIN quotes USING (currency, minute) WHERE plausible GROUP BY ALL"""


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model, then return the feed's USD minute prices with predictions."""
    scratch_dir = new_scratch_path(spark, "price-scoring")
    run_model_fit(spark, table_path(data_dir, "model_rows"), f"{scratch_dir}/model")
    model = load_latest_model(spark, f"{scratch_dir}/model")
    series_dfs = read_landed_tables(spark, data_dir, "dominance", "market_cap")
    return PriceScoring(spark, scratch_dir, model, *series_dfs).catch_up(
        _read_stream(spark, data_dir)
    )
