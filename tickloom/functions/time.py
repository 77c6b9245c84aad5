"""UTC time bucketing and timestamp parsing.

Buckets are represented internally by their index since the epoch, because integers are cheap to
hash, shuffle and compare. Labels are formatted last, after aggregation. Nothing in this module
depends on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    regexp_extract,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from tickloom.functions.numbers import floor_div

# Larger values fall after the year 2286 and indicate milliseconds mislabeled as seconds.
EPOCH_SECONDS_LIMIT = 10_000_000_000
# Spark timestamps cover about 290,000 years on either side of the epoch.
_TIMESTAMP_LIMIT = 9e12

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
MINUTES_PER_DAY = MINUTES_PER_HOUR * HOURS_PER_DAY

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_MINUTE_LABEL = rf"\A{_DATE} {_HOUR_MINUTE}\z"
_ISO_TIME = (
    rf"\A{_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]++)?(?:Z|[+-]{_HOUR_MINUTE})?\z"
)


@dataclass(frozen=True)
class Grain:
    """A time bucket granularity. ``name`` is also the name of its bucket index column."""

    name: str
    seconds: int

    def of(self, ts: Column | str) -> Column:
        """Return the bucket index for a timestamp."""
        return floor(unix_seconds(ts) / self.seconds).alias(self.name)

    def of_epoch(self, epoch_s: Column | str) -> Column:
        """Return the bucket index for integer epoch seconds."""
        return floor_div(epoch_s, self.seconds).alias(self.name)

    def of_bucket(self, finer_grain: "Grain") -> Column:
        """Roll up the row's ``finer_grain`` bucket index to this grain."""
        return floor_div(finer_grain.name, self.seconds // finer_grain.seconds).alias(
            self.name
        )

    def start(self, bucket: Column | None = None) -> Column:
        """Return the start timestamp of ``bucket``, which defaults to this grain's column."""
        bucket = col(self.name) if bucket is None else bucket
        return timestamp_seconds(bucket.cast("long") * self.seconds).alias(
            f"{self.name}_start"
        )


SECOND = Grain("second", 1)
MINUTE = Grain("minute", 60)
FIVE_MINUTES = Grain("slot", 300)
HOUR = Grain("hour", 3_600)
DAY = Grain("day", 86_400)


def _format_time_bucket(grain: Grain, bucket: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add(grain.name, bucket, epoch).cast("string")


def minute_label(minute: Column | str = "minute") -> Column:
    """Format an epoch minute as ``yyyy-MM-dd HH:mm``."""
    return substring_index(_format_time_bucket(MINUTE, minute), ":", 2).alias(
        "minute_label"
    )


def hour_label(hour: Column | str = "hour") -> Column:
    """Format an epoch hour as ``yyyy-MM-dd HH``."""
    return substring_index(_format_time_bucket(HOUR, hour), ":", 1).alias("hour_label")


def epoch_day_to_date(day: Column | str = "day") -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(day)


def month_label(day: Column | str = "day") -> Column:
    """Format the calendar month of an epoch day as ``yyyy-MM``."""
    return substring_index(epoch_day_to_date(day).cast("string"), "-", 2).alias(
        "month_label"
    )


def is_epoch_seconds(value: Column) -> Column:
    """Check whether a number is in the plausible range for epoch seconds."""
    return (value >= 0) & (value < EPOCH_SECONDS_LIMIT)


def timestamp_or_null(epoch_s: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null for NaN or out-of-range values."""
    return when(F.abs(epoch_s) < _TIMESTAMP_LIMIT, timestamp_seconds(epoch_s))


def _parse_hhmm_seconds(text: Column, position: int) -> Column:
    """Parse ``HH:mm`` at ``position`` into seconds. Negative positions count from the end."""
    hours, minutes = (
        text.substr(start, 2).cast("long") for start in (position, position + 3)
    )
    return hours * HOUR.seconds + minutes * MINUTE.seconds


def _parse_minute_start(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd?HH:mm`` prefix into epoch seconds, or null if the date is invalid."""
    day = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    return day * DAY.seconds + _parse_hhmm_seconds(text, 12)


def parse_minute_label(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm`` into epoch seconds, returning null if invalid."""
    return when(text.rlike(_MINUTE_LABEL), _parse_minute_start(text))


def parse_iso_millis(text: Column) -> Column:
    """Parse an ISO timestamp into epoch milliseconds, returning null if invalid.

    A ``T`` or one space separates date and time. Fractional seconds are optional and truncated to
    milliseconds. The offset is ``Z``, ``+HH:mm`` or ``-HH:mm``, and defaults to UTC.
    """
    sign = text.substr(-6, 1)
    abs_offset = _parse_hhmm_seconds(text, -5)
    offset = when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    seconds = _parse_minute_start(text) + text.substr(18, 2).cast("long") - offset
    millis = rpad(regexp_extract(text, r"\.([0-9]{1,3})", 1), 3, "0").cast("long")
    return when(text.rlike(_ISO_TIME), seconds * 1000 + millis)


def seconds_text(epoch_ms: Column) -> Column:
    """Non-negative epoch milliseconds as plain seconds: ``1519257600.25``, ``1519257600``."""
    millis = epoch_ms % 1000
    fraction = btrim(concat(lit("."), lpad(millis.cast("string"), 3, "0")), lit("0"))
    return concat_ws("", floor_div(epoch_ms, 1000), when(millis > 0, fraction))
