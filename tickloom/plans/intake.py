"""Ingestion queries that clean raw source data and report on its quality and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.time import timestamp_or_null
from tickloom.jobs import prepare
from tickloom.operators import lateness, quality
from tickloom.plans import sql
from tickloom.sources.datasets import Datasets
from tickloom.sources.tables import load, read_landed_tables, table_path
from tickloom.sources.ticks import parse_valid_ticks
from tickloom.sources.vendor import parse_exported_trades
from tickloom.streaming.base import filter_trade_messages
from tickloom.workspace import new_scratch_path


def vendor_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a venue's exports into one tick file and return the line for each valid record."""
    scratch_dir = new_scratch_path(spark, "vendor-merge")
    exports_path = table_path(data_dir, "vendor_trades")
    return prepare.run_vendor_merge(
        spark, exports_path, f"{scratch_dir}/vendorUSD.csv.gz", scratch_dir
    )


VENDOR_FILE_MERGE_SQL = rf"""
WITH {sql.VENDOR_TRADES}
SELECT record_id, file_no,
    concat_ws(
        ',', regexp_replace(printf('%d.%03d', millis // 1000, millis % 1000), '\.?0{{0,3}}$', ''),
        price_text, amount_text
    ) AS tick_line
FROM vendor"""


def vendor_overlap_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a venue's exports, deduplicating trades across overlapping export files."""
    scratch_dir = new_scratch_path(spark, "vendor-overlaps")
    exports_path = table_path(data_dir, "vendor_trades")
    output_path = f"{scratch_dir}/vendorUSD.csv.gz"
    return prepare.run_vendor_merge(
        spark, exports_path, output_path, scratch_dir, drop_overlaps=True
    )


VENDOR_OVERLAP_REMOVAL_SQL = f"""
SELECT record_id, file_no, tick_line
FROM (SELECT *, count(*) OVER (PARTITION BY tick_line, file_no) AS n FROM ({VENDOR_FILE_MERGE_SQL}))
QUALIFY rank() OVER (PARTITION BY tick_line ORDER BY n DESC, file_no) = 1"""


def series_download_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful dominance and market cap downloads into one row per data point."""
    scratch_dir = new_scratch_path(spark, "flat-series")
    payloads_path = table_path(data_dir, "series_payloads")
    return prepare.run_series_flatten(
        spark, payloads_path, f"{scratch_dir}/series", f"{scratch_dir}/failed"
    )


SERIES_DOWNLOAD_FLATTEN_SQL = f"""
WITH {sql.SERIES_POINTS}
SELECT fetch_id, point_no, data_key, epoch_ms, series_value FROM series_points"""


def tick_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid tick lines into one typed table, with each file's venue and currency."""
    scratch_dir = new_scratch_path(spark, "tick-load")
    lines_path = table_path(data_dir, "tick_lines")
    return prepare.run_tick_load(
        spark, lines_path, f"{scratch_dir}/ticks", f"{scratch_dir}/quarantine"
    )


TICK_FILE_LOAD_SQL = f"""
WITH {sql.TICKS}
SELECT line_id, left(file_name, -10) AS venue, currency, whole_seconds::BIGINT AS epoch_s,
    trim(fields[2])::FLOAT AS price, trim(fields[3])::FLOAT AS amount
FROM ticks"""


def tick_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine tick lines that would fail a strict run, with the reason, for later repair."""
    scratch_dir = new_scratch_path(spark, "quarantine")
    return prepare.run_quarantine(
        spark, table_path(data_dir, "tick_lines"), scratch_dir
    )


TICK_LINE_QUARANTINE_SQL = f"""
WITH {sql.TICKS}
SELECT line_id, file_name, line_text, reason
FROM judged_lines WHERE currency IS NOT NULL AND reason IS NOT NULL"""


def tick_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid tick lines from quarantined lines where the repair is unambiguous."""
    quarantined_lines = tick_line_quarantine(spark, data_dir)
    return prepare.run_line_repair(
        quarantined_lines, new_scratch_path(spark, "repaired-lines")
    )


def _to_seconds_sql(expr: str) -> str:
    one_digit, two_digits, three_digits = (f"{expr}[4:{end}]" for end in (4, 5, 6))
    truncated_prefixes = f"{three_digits}, {two_digits} || {one_digit}, {one_digit} || {two_digits}, repeat({one_digit}, 3)"
    is_millis = rf"regexp_full_match({expr}, '\d{{13}}') AND {expr}[:3] NOT IN ({truncated_prefixes})"
    return (
        f"CASE WHEN {is_millis} THEN {expr}[:10] || '.' || {expr}[11:] ELSE {expr} END"
    )


TICK_LINE_REPAIR_SQL = rf"""
WITH {sql.TICKS},
unsigned AS (
    SELECT line_id, file_name, reason,
        MAP {{'USD': '$', 'EUR': '€', 'JPY': '¥'}}[currency] AS own_sign,
        regexp_replace(line_text, '^([^,]*),[¤' || own_sign || ']', '\1,') AS line
    FROM judged_lines WHERE currency IS NOT NULL AND reason IS NOT NULL
),
tidied AS (
    SELECT line_id, file_name, reason,
        string_split(regexp_replace(line, ',(buy|sell)$', ''), ',') AS fields,
        try_cast({_to_seconds_sql("fields[1]")} AS DOUBLE) AS first_time
    FROM unsigned WHERE len(fields) % 2 = 1
),
timed AS (
    SELECT *, fields[2 * part_no + 1] AS field, [
        ending FOR ending IN [
            regexp_extract(field, form || '$')
            FOR form IN ['\d{{10}}', '\d{{10}}\.\d+', '\d{{13}}']
        ] IF abs(try_cast(ending[:10] AS DOUBLE) - first_time) <= part_no * 86400
            AND {sql.is_decimal("left(field, len(field) - len(ending))")}
    ] AS readings,
        CASE WHEN part_no = 0 THEN field WHEN len(readings) = 1 THEN readings[1] END AS written
    FROM (SELECT *, unnest(range(len(fields) // 2))::INT AS part_no FROM tidied)
),
parts AS (
    SELECT *, {_to_seconds_sql("written")} AS time, fields[2 * part_no + 2] AS price,
        left(fields[2 * part_no + 3], len(fields[2 * part_no + 3]) - len(
            lead(written, 1, '') OVER (PARTITION BY line_id ORDER BY part_no)
        )) AS amount
    FROM timed
)
SELECT line_id, part_no, file_name, reason, concat_ws(',', time, price, amount) AS tick_line
FROM parts
QUALIFY bool_and(
    {sql.is_decimal("time")} AND {sql.is_decimal("price")} AND {sql.is_decimal("amount")}
    AND try_cast(trim(time) AS DOUBLE) >= 0 AND try_cast(trim(time) AS DOUBLE) < 1e10
) OVER (PARTITION BY line_id) AND NOT EXISTS (
    FROM range(1, 14) AS remains(n), range(-1, 2) AS periods(shift)
    WHERE (len(fields) > 3 OR n > 3) AND {sql.is_decimal("left(amount, -n)")} AND starts_with(
        (try_cast(fields[1][:4] AS INT) + shift)::VARCHAR, right(amount, n)[:4]
    )
)"""


def tick_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tick file passes strict validation, and its first invalid line if any."""
    return quality.validate_tick_files(load(spark, data_dir, "tick_lines"))


TICK_FILE_VALIDATION_SQL = f"""
WITH {sql.TICKS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        lag(seconds) OVER (PARTITION BY file_name, reason IS NULL ORDER BY line_id) AS previous
    FROM judged_lines
)
SELECT file_name, currency, count(*) AS n_lines, count(reason) AS n_bad,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    count(*) FILTER (reason IS NULL AND seconds < previous) AS n_backward,
    currency IS NOT NULL AND n_bad = 0 AS passed
FROM placed GROUP BY file_name, currency"""


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total rows, usable rows and time coverage for the minute market job's seven inputs."""
    return quality.summarize_datasets(*Datasets.landed(data_dir).read(spark))


DATASET_INVENTORY_SQL = f"""
WITH {sql.TICKS}, {sql.quotes_cte()}, {sql.SERIES},
sizes AS (
    SELECT lower(currency) AS dataset, count(*) AS n_rows FROM judged_lines GROUP BY 1
    UNION ALL SELECT lower(pair), count(*) FROM fx_minutes
        WHERE pair IN ('EURUSD', 'JPYUSD') GROUP BY 1
    UNION ALL SELECT 'dominance', count(*) FROM dominance
    UNION ALL SELECT 'cap', count(*) FROM market_cap
),
usable AS (
    SELECT lower(currency) AS dataset, minute FROM ticks
    UNION ALL SELECT lower(pair), minute FROM quotes WHERE plausible
    UNION ALL SELECT 'dominance', date_trunc('minute', ts) FROM pct_points
    UNION ALL SELECT 'cap', date_trunc('minute', ts) FROM cap_points
)
SELECT dataset, coalesce(max(n_rows), 0) AS n_rows, count(minute) AS n_usable,
    count(DISTINCT minute) AS n_minutes,
    strftime(min(minute), '%Y-%m-%d %H:%M') AS first_minute,
    strftime(max(minute), '%Y-%m-%d %H:%M') AS last_minute
FROM (SELECT unnest(['usd', 'eur', 'jpy', 'eurusd', 'jpyusd', 'dominance', 'cap']) AS dataset)
LEFT JOIN sizes USING (dataset) LEFT JOIN usable USING (dataset)
GROUP BY dataset"""


def download_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download coverage per series and daily window, to identify windows to refetch."""
    return quality.download_coverage(load(spark, data_dir, "series_payloads"))


DOWNLOAD_WINDOW_COVERAGE_SQL = f"""
WITH {sql.SERIES_POINTS},
windows AS (
    SELECT unnest(['coin', 'market_cap_by_available_supply']) AS data_key, window_start_ms
    FROM range(1367174820000, 1522954020000, 86400000) AS starts(window_start_ms)
)
SELECT data_key, window_start_ms, window_start_ms + 86400000 AS window_end_ms,
    count(fetch_id) AS n_fetches, count(list) AS n_succeeded,
    CASE WHEN max(len(list)) > 0 THEN 'covered' WHEN n_succeeded > 0 THEN 'empty'
        WHEN n_fetches > 0 THEN 'failed' ELSE 'unrequested' END AS coverage
FROM windows LEFT JOIN fetches USING (data_key, window_start_ms)
GROUP BY data_key, window_start_ms"""


def series_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 15 minutes in dominance or market cap, and the windows to refetch."""
    return quality.series_gaps(
        *read_landed_tables(spark, data_dir, "dominance", "market_cap")
    )


SERIES_GAP_RUNS_SQL = f"""
WITH {sql.SERIES},
points AS (
    SELECT 'dominance' AS dataset, ts FROM pct_points UNION ALL SELECT 'cap', ts FROM cap_points
)
SELECT dataset, lag(ts) OVER (PARTITION BY dataset ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    epoch_ms(time_bucket(INTERVAL 1 DAY, gap_start, epoch_ms(1367174820000))) AS first_window_ms,
    epoch_ms(time_bucket(INTERVAL 1 DAY, gap_end, epoch_ms(1367174820000))) AS last_window_ms
FROM points QUALIFY gap_seconds > 900"""


def feed_wait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time feed trades and complete minutes for each candidate watermark delay."""
    return lateness.watermark_coverage(
        filter_trade_messages(load(spark, data_dir, "feed_messages"))
    )


FEED_WAIT_COVERAGE_SQL = f"""
WITH {sql.FEED_TRADES},
judged AS (
    SELECT *, received_at BETWEEN ts AND ts + to_seconds(wait_seconds) AS in_time,
        bool_and(in_time) OVER (PARTITION BY wait_seconds, currency, minute) AS is_complete
    FROM (SELECT *, unnest([1, 10, 60, 600, 3600, 14400]) AS wait_seconds FROM blendable)
)
SELECT wait_seconds, count(*) FILTER (in_time) AS n_in_time, n_in_time / count(*) AS trade_share,
    count(DISTINCT (currency, minute)) FILTER (is_complete) AS n_complete_minutes,
    n_complete_minutes / count(DISTINCT (currency, minute)) AS minute_share
FROM judged GROUP BY wait_seconds"""


def source_price_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly prices from tick files, exports and the feed against the warehouse.

    This exposes wrong units, wrong time zones and missing hours before a source is blended.
    """
    trades, lines, exports, messages = read_landed_tables(
        spark, data_dir, "trades", "tick_lines", "vendor_trades", "feed_messages"
    )
    sources = {
        "warehouse": trades,
        "files": parse_valid_ticks(lines).withColumn(
            "ts", timestamp_or_null(col("epoch_s"))
        ),
        "exports": parse_exported_trades(exports),
        "feed": filter_trade_messages(messages),
    }
    return quality.source_differences(sources, standard="warehouse")


SOURCE_PRICE_AGREEMENT_SQL = f"""
WITH {sql.TICKS}, {sql.VENDOR_TRADES},
sourced AS (
    SELECT 'warehouse' AS source, currency, {sql.utc("ts")} AS ts, price FROM trades
    UNION ALL SELECT 'files', currency, minute, try_cast(trim(fields[2]) AS FLOAT) FROM ticks
    UNION ALL SELECT 'exports', 'USD', epoch_ms(millis), try_cast(price_text AS DOUBLE) FROM vendor
    UNION ALL SELECT 'feed', currency, {sql.utc("ts")}, price FROM feed_messages
        WHERE kind = 'trade'
),
hours AS (
    SELECT source, currency, date_trunc('hour', ts) AS hour, count(*) AS n, avg(price) AS mean
    FROM sourced
    WHERE currency IN ('USD', 'EUR', 'JPY') AND ts IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
),
standard AS (SELECT currency, hour, mean AS standard_mean FROM hours WHERE source = 'warehouse')
SELECT source, currency, hour::DATE AS trade_date, sum(n)::BIGINT AS n_trades, count(*) AS n_hours,
    count(factor) AS n_compared, {sql.FACTOR_STATS}
FROM (SELECT *, mean / standard_mean AS factor FROM hours LEFT JOIN standard USING (currency, hour))
GROUP BY ALL"""
