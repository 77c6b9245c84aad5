"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries favour clarity and work on individual trades, so they validate the Spark plans
independently. They expect each landed table to be registered as a view of the same name, and
return timezone-naive UTC timestamps.
"""

MINUTE_LABEL = "strftime(minute, '%Y-%m-%d %H:%M') AS minute_label"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def from_epoch(epoch_seconds: str) -> str:
    """Return SQL that converts whole epoch seconds to a UTC timestamp, or null if out of range."""
    return f"try(make_timestamp(({epoch_seconds})::BIGINT * 1000000))"


def is_decimal(expr: str) -> str:
    """Return SQL that checks whether a string is a decimal that is finite as a 32-bit float."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    float_expr = f"try_cast(trim({expr}) AS FLOAT)"
    return f"coalesce(regexp_full_match({expr}, '{pattern}') AND isfinite({float_expr}), false)"


def _json_number(element: str, path: str, json_types: str, target_type: str) -> str:
    cast_expr = f"try_cast(json_extract_string({element}, '{path}') AS {target_type})"
    return f"CASE WHEN json_type({element}, '{path}') IN ({json_types}) THEN {cast_expr} END"


_INTEGERS = "'BIGINT', 'UBIGINT'"
_NUMBERS = f"{_INTEGERS}, 'DOUBLE'"

TRADES = f"""
timed AS (
    SELECT *, date_trunc('minute', ts) AS minute, date_trunc('hour', ts) AS hour
    FROM (SELECT * REPLACE ({utc("ts")} AS ts) FROM trades WHERE ts IS NOT NULL)
),
priced AS (SELECT * FROM timed WHERE isfinite(price)),
positive AS (SELECT * FROM priced WHERE price > 0),
blendable AS (SELECT * FROM priced WHERE currency IN ('USD', 'EUR', 'JPY'))"""

LATEST_LOAD_ORDER = """
    loaded_on DESC, trades.ts DESC NULLS LAST, price DESC NULLS LAST, amount DESC NULLS LAST,
    venue DESC, currency DESC"""

FEED_TRADES = f"""
messages AS (
    SELECT * REPLACE ({utc("ts")} AS ts, {utc("received_at")} AS received_at) FROM feed_messages
),
blendable AS (
    SELECT *, date_trunc('minute', ts) AS minute
    FROM messages
    WHERE kind = 'trade' AND currency IN ('USD', 'EUR', 'JPY')
        AND ts IS NOT NULL AND isfinite(price)
)"""


def quotes_cte(table: str = "fx_minutes", cte_name: str = "quotes") -> str:
    """Build a CTE of a rate table's finite EUR and JPY quotes, with minute and hour columns."""
    return f"""
{cte_name} AS (
    SELECT pair, left(pair, 3) AS currency, epoch_s, ratio,
        date_trunc('minute', {from_epoch("epoch_s")}) AS minute,
        date_trunc('hour', {from_epoch("epoch_s")}) AS hour,
        epoch_s >= 0 AND epoch_s < 1e10 AS plausible
    FROM {table}
    WHERE pair IN ('EURUSD', 'JPYUSD') AND epoch_s IS NOT NULL AND isfinite(ratio)
)"""


RATED_TRADES = f"""{quotes_cte()},
rates AS (SELECT currency, minute, avg(ratio) AS ratio FROM quotes GROUP BY ALL),
rated AS (
    SELECT blendable.*, CASE WHEN currency = 'USD' THEN 1.0 ELSE ratio END AS rate
    FROM blendable LEFT JOIN rates USING (currency, minute)
),
minute_prices AS (
    SELECT minute, count(*) AS n_trades, avg(price * coalesce(rate, 0)) AS price
    FROM rated GROUP BY minute
)"""

FACTOR_STATS = (
    "avg(factor) AS mean_factor, min(factor) AS low_factor, max(factor) AS high_factor"
)

SERIES = f"""
pct_points AS (SELECT {utc("ts")} AS ts, pct FROM dominance WHERE ts IS NOT NULL AND isfinite(pct)),
cap_points AS (
    SELECT {utc("ts")} AS ts, cap FROM market_cap WHERE ts IS NOT NULL AND isfinite(cap)
),
minute_pct AS (
    SELECT date_trunc('minute', ts) AS minute, avg(pct) AS dominance FROM pct_points GROUP BY 1
),
minute_cap AS (
    SELECT date_trunc('minute', ts) AS minute, avg(cap) AS cap FROM cap_points GROUP BY 1
),
hour_pairs AS (
    SELECT date_trunc('hour', ts) AS hour, count(*) AS n_pairs,
        avg(pct) AS dominance, avg(cap) AS cap
    FROM pct_points JOIN cap_points USING (ts) GROUP BY 1
)"""

TICKS = rf"""
judged_lines AS (
    SELECT *,
        nullif(regexp_extract(file_name, '(USD|EUR|JPY)\.csv\.gz$', 1), '') AS currency,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN NOT {is_decimal("fields[1]")} OR seconds < 0 OR whole_seconds >= 1e10
                THEN 'bad_time'
            WHEN NOT {is_decimal("fields[2]")} THEN 'bad_price'
            WHEN NOT {is_decimal("fields[3]")} THEN 'bad_amount'
        END AS reason
    FROM (
        SELECT *, string_split(line_text, ',') AS fields,
            try_cast(trim(fields[1]) AS DOUBLE) AS seconds,
            floor(try_cast(regexp_replace(trim(fields[1]), '\.\d*$', '.0') AS DOUBLE))
                AS whole_seconds
        FROM tick_lines
    )
),
ticks AS (
    SELECT *, date_trunc('minute', {from_epoch("whole_seconds")}) AS minute,
        try_cast(trim(fields[2]) AS DOUBLE) AS price
    FROM judged_lines WHERE currency IS NOT NULL AND reason IS NULL
)"""

VENDOR_TRADES = rf"""
vendor_parts AS (
    SELECT *, unnest(regexp_extract(
        trim(time_text, ' '),
        '^(\d{{4}}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['date_text', 'clock', 'fraction', 'sign', 'zone_hours', 'zone_minutes']))
    FROM vendor_trades
    WHERE {is_decimal("price_text")} AND {is_decimal("amount_text")}
),
vendor AS (
    SELECT * FROM (
        SELECT record_id, file_no, price_text, amount_text,
            epoch_ms(try_cast(date_text || ' ' || clock AS TIMESTAMP))
                + rpad(fraction, 3, '0')::BIGINT
                - coalesce(try_cast(sign || zone_hours AS BIGINT) * 3600000, 0)
                - coalesce(try_cast(sign || zone_minutes AS BIGINT) * 60000, 0) AS millis
        FROM vendor_parts
    ) WHERE millis >= 0
)"""

RATE_POINTS = f"""
rate_lists AS (
    SELECT document_id, pair, fetched_at,
        json_extract(try_cast(body AS JSON), '$.HistoricalPoints[*]') AS list
    FROM fx_documents
),
rate_points AS (
    SELECT * FROM (
        SELECT document_id, pair, fetched_at, point_no,
            {_json_number("element", "$.PointInTime", _INTEGERS, "BIGINT")} AS millis,
            {_json_number("element", "$.InterbankRate", _NUMBERS, "DOUBLE")} AS ratio
        FROM (
            SELECT * EXCLUDE (list), unnest(list) AS element,
                (generate_subscripts(list, 1) - 1)::INT AS point_no
            FROM rate_lists
        )
    ) WHERE millis IS NOT NULL
)"""

SERIES_POINTS = f"""
fetches AS (
    SELECT fetch_id, data_key, window_start_ms, fetched_at,
        CASE WHEN http_status BETWEEN 200 AND 299 AND json_type(member) = 'ARRAY'
            THEN json_extract(member, '$[*]') END AS list
    FROM (
        SELECT *, json_extract(try_cast(body AS JSON), '$."' || data_key || '"') AS member
        FROM series_payloads
    )
),
series_points AS (
    SELECT * FROM (
        SELECT fetch_id, data_key, fetched_at, point_no,
            {_json_number("element", "$[0]", _INTEGERS, "BIGINT")} AS epoch_ms,
            {_json_number("element", "$[1]", _NUMBERS, "DOUBLE")} AS series_value
        FROM (
            SELECT * EXCLUDE (list), unnest(list) AS element,
                (generate_subscripts(list, 1) - 1)::INT AS point_no
            FROM fetches
        )
    ) WHERE epoch_ms IS NOT NULL
)"""

EXAMPLES = """
minute_rows AS (
    SELECT *, epoch(ts)::BIGINT AS epoch_s
    FROM (SELECT *, try_strptime(minute_text, '%Y-%m-%d %H:%M') AS ts FROM model_rows)
    WHERE length(minute_text) = 16 AND strftime(ts, '%Y-%m-%d %H:%M') = minute_text
),
examples AS (
    SELECT *, floor(epoch_s / 300)::BIGINT % 5 = 0 AS is_test
    FROM minute_rows WHERE isfinite(dominance) AND isfinite(cap) AND isfinite(price)
)"""
