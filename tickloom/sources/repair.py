"""Recover trades from quarantined lines that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    left,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tickloom.functions.columns import compute_once
from tickloom.functions.numbers import is_decimal_number
from tickloom.functions.time import DAY
from tickloom.sources.ticks import file_currency, rejection_reason

# Only the file's own currency symbol and the generic symbol are stripped. A different currency's
# symbol makes the price suspect, so it is left in place.
CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€", "JPY": "¥"}
GENERIC_CURRENCY_SYMBOL = "¤"

# Epoch timestamp formats: whole seconds, fractional seconds and milliseconds.
TIMESTAMP_PATTERNS = (r"[0-9]{10}", r"[0-9]{10}\.[0-9]+", r"[0-9]{13}")
# Assumed maximum gap between consecutive trades in a file.
MAX_SECONDS_APART = DAY.seconds

# Thirteen digits may also be epoch seconds preceded by three digits of truncated timestamps.
_TRUNCATED_TIMESTAMP_PREFIX_PATTERN = r"(...)\1|(.)(.)\2\2\3|(.)\4(.)\4\5|(.)\6\6\6"
_EPOCH_MILLIS_PATTERN = rf"\A(?!{_TRUNCATED_TIMESTAMP_PREFIX_PATTERN})(?<whole>[0-9]{{10}})(?<part>[0-9]{{3}})\z"
_SIDE_FIELD_PATTERN = r",(?:buy|sell)\z"


def repair_lines(quarantine_df: DataFrame) -> DataFrame:
    """Return ``(line_id, part_no, file_name, reason, tick_line)`` for each recoverable trade.

    Millisecond timestamps are converted to seconds, and currency symbols and a trailing ``buy`` or
    ``sell`` are stripped. Where a newline is missing, an amount is concatenated with the next
    timestamp. Such a field is split only if exactly one candidate timestamp is close to the line's
    first timestamp and every resulting trade is valid. Even then, a trade is dropped if its amount
    could end with a truncated timestamp.
    """
    fields = col("fields")
    timestamps = col("times")

    def build_tick_line(timestamp: Column, index: Column) -> Column:
        amount = _strip_suffix(
            fields[2 * index + 2], coalesce(get(timestamps, index + 1), lit(""))
        )
        return concat(
            _millis_to_seconds(timestamp),
            lit(","),
            fields[2 * index + 1],
            lit(","),
            amount,
        )

    return (
        quarantine_df.withColumn(
            "fields", compute_once(split(_clean_line(col("line_text")), ","))
        )
        .filter((size(fields) >= 3) & (size(fields) % 2 == 1))
        .withColumn("times", compute_once(_extract_timestamps(fields)))
        .withColumn("parts", compute_once(transform(timestamps, build_tick_line)))
        .filter(
            forall(
                "parts",
                lambda part: part.isNotNull() & rejection_reason(line=part).isNull(),
            )
        )
        .select("*", posexplode("parts").alias("part_no", "tick_line"))
        .filter(
            ~_may_end_with_truncated_timestamp(
                substring_index("tick_line", ",", -1), timestamps
            )
        )
        .select("line_id", "part_no", "file_name", "reason", "tick_line")
    )


def _clean_line(line: Column) -> Column:
    symbol = coalesce(
        *(when(file_currency() == c, s) for c, s in CURRENCY_SYMBOLS.items())
    )
    symbol_pattern = concat(
        lit(r"\A([^,]*),["), symbol, lit(f"{GENERIC_CURRENCY_SYMBOL}]")
    )
    return regexp_replace(
        regexp_replace(line, symbol_pattern, "$1,"), _SIDE_FIELD_PATTERN, ""
    )


def _millis_to_seconds(timestamp: Column) -> Column:
    return regexp_replace(timestamp, _EPOCH_MILLIS_PATTERN, "${whole}.${part}")


def _strip_suffix(field: Column, suffix: Column) -> Column:
    return left(field, F.length(field) - F.length(suffix))


def _extract_timestamps(fields: Column) -> Column:
    """Extract the raw timestamp of each trade in a line; null where there is no unique match."""
    first_epoch_s = _millis_to_seconds(fields[0]).try_cast("double")

    def extract_timestamp(index: Column) -> Column:
        field = fields[2 * index]

        def is_plausible(timestamp: Column) -> Column:
            gap_seconds = F.abs(
                substring(timestamp, 1, 10).try_cast("double") - first_epoch_s
            )
            in_range = gap_seconds <= index * MAX_SECONDS_APART
            return (
                (timestamp != "")
                & in_range
                & is_decimal_number(_strip_suffix(field, timestamp))
            )

        suffixes = array(
            *(
                regexp_extract(field, rf"{pattern}\z", 0)
                for pattern in TIMESTAMP_PATTERNS
            )
        )
        candidates = F.filter(suffixes, is_plausible)
        return when(index == 0, field).when(size(candidates) == 1, candidates[0])

    return transform(
        sequence(lit(0), (size(fields) / 2).cast("int") - 1), extract_timestamp
    )


def _may_end_with_truncated_timestamp(amount: Column, timestamps: Column) -> Column:
    """Check whether an amount may end with a timestamp fragment from a truncated line.

    A fragment is 1 to 13 digits that start like a timestamp within some days of the line's others.
    If the line has no other missing newline, matches under four digits are treated as coincidental.
    """
    epoch_prefix = substring(timestamps[0], 1, 4).try_cast("int")

    def ends_with_fragment(length: Column) -> Column:
        fragment = right(amount, length)
        prefixes = transform(
            sequence(epoch_prefix - 1, epoch_prefix + 1), lambda n: n.cast("string")
        )
        matches_prefix = exists(
            prefixes, lambda prefix: prefix.startswith(substring(fragment, 1, 4))
        )
        return matches_prefix & is_decimal_number(_strip_suffix(amount, fragment))

    min_length = when(size(timestamps) > 1, 1).otherwise(4)
    return exists(sequence(min_length, lit(13)), ends_with_fragment).eqNullSafe(True)
