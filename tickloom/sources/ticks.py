"""Readers for trade files: headerless, unquoted gzip CSV named ``<venue><CURRENCY>.csv.gz``.

The files are read as text and parsed afterwards, because Spark's CSV reader skips blank lines,
honours quotes and accepts ``NaN`` as a price, all of which must be reported as invalid here.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    left,
    length,
    lit,
    pmod,
    rlike,
    shiftright,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from tickloom.currencies import CURRENCIES
from tickloom.functions.columns import compute_once
from tickloom.functions.numbers import is_decimal_number
from tickloom.functions.time import MINUTE, is_epoch_seconds
from tickloom.sources.files import (
    FILE_SUFFIX,
    bytes_per_core,
    source_file_name,
    is_trade_file,
    read_numbered_lines,
)
from tickloom.sources.series_files import series_schema
from tickloom.sources.tables import (
    SCHEMAS,
    is_landed_table,
    create_literal_df,
    read_landed_table,
)
from tickloom.workspace import materialize, materialize_and_split

log = logging.getLogger(__name__)

TICK_MEASURES = ("price", "amount")
TICK_FILE_PATTERN = "*{" + ",".join(CURRENCIES) + "}" + FILE_SUFFIX

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_text", "reason")

# Gzip is not splittable, so one task decompresses a large file and a shuffle parallelizes parsing.
# Only shuffle files above this size and, in batch reads, above one core's share of the input.
LARGE_FILE_BYTES = 64 * 1024 * 1024
_LINE_BLOCK_BITS = 16

# The last ten digits of a line id hold the line number within its file.
LINE_IDS_PER_FILE = 10**10

# Fast path: nearly all fields match these patterns, whose digit limits guarantee in-range values.
_PLAIN_TIME = r"[0-9]{1,10}+(?:\.[0-9]*+)?"
_PLAIN_MEASURE = r"-?[0-9]{1,38}+(?:\.[0-9]*+)?"


def read_tick_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(line_id, file_name, line_text)`` from a landed table or from files matching a glob.

    For files, ``line_id`` is a hash of the file name followed by the ten-digit line number, and is
    stable across runs. A glob with no matches logs a warning and returns an empty DataFrame.
    """
    if is_landed_table(location):
        return read_landed_table(spark, location, "tick_lines")
    try:
        is_large = _is_larger_than(
            max(LARGE_FILE_BYTES, bytes_per_core(spark, location))
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not re.search(
            r"[*?\[{]", location
        ):
            raise
        log.warning("no trade file matches %s", location)
        return create_literal_df(spark, [], SCHEMAS["tick_lines"])
    name_hash = xxhash64("file_name", substring_index("file_path", "/", -1))
    base_id = pmod(name_hash, lit(2**63 // LINE_IDS_PER_FILE)) * LINE_IDS_PER_FILE
    columns = (base_id + col("line_no")).alias("line_id"), "file_name", "line_text"
    small_df = read_numbered_lines(spark, location, ~is_large).select(*columns)
    large_df = read_numbered_lines(spark, location, is_large).select(*columns)
    # Keep adjacent lines in one partition, so each task sees few minutes and can pre-aggregate.
    return small_df.union(large_df.repartition(shiftright("line_id", _LINE_BLOCK_BITS)))


def stream_tick_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line_text)`` from the trade files arriving in ``folder``."""
    # Delivered files often keep their original modification time and must not be skipped as stale.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw_df = reader.text(f"{folder}/{TICK_FILE_PATTERN}")
    columns = source_file_name().alias("file_name"), col("value").alias("line_text")
    is_large = _is_larger_than(LARGE_FILE_BYTES)
    small_df, large_df = (
        raw_df.filter(cond).select(*columns) for cond in (~is_large, is_large)
    )
    return small_df.union(large_df.hint("rebalance"))


def _is_larger_than(n_bytes: int) -> Column:
    """Build a file size predicate.

    Spark applies it during file listing, so two scans with opposite filters read each file once.
    """
    return col("_metadata.file_size") > n_bytes


def file_currency(currencies: Sequence[str] = CURRENCIES) -> Column:
    """Extract the currency from the ``file_name`` suffix; null if none of ``currencies`` match."""
    file_name = col("file_name")
    matches = (
        when(file_name.endswith(code + FILE_SUFFIX), code) for code in currencies
    )
    return coalesce(*matches).alias("currency")


def trade_file_lines(
    lines: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Filter to lines from trade files in ``currencies`` and add a ``currency`` column."""
    trade_lines = lines.filter(is_trade_file(col("file_name"), currencies))
    return trade_lines.select("*", file_currency(currencies))


def _extract_field(line: Column | str, index: int) -> Column:
    return substring_index(substring_index(line, ",", index + 1), ",", -1)


def _truncate_to_seconds(time: Column) -> Column:
    """Truncate a time to whole seconds as a string, since casting to double could round it up."""
    has_exponent = time.contains("e") | time.contains("E")
    integer_part = when(~has_exponent, substring_index(time, ".", 1).try_cast("long"))
    return coalesce(integer_part, floor(time.try_cast("double")))


def rejection_reason(
    measures: Sequence[str] = TICK_MEASURES, line: Column | str = "line_text"
) -> Column:
    """Return a line's first validation failure, or null if the line is valid.

    The reasons are ``blank``, ``field_count``, ``bad_time`` and ``bad_<measure>``.
    """
    fast_path_pattern = (
        rf"\A{_PLAIN_TIME}" + f",{_PLAIN_MEASURE}" * len(measures) + r"\z"
    )
    time = _extract_field(line, 0)
    in_range = (time.try_cast("double") >= 0) & is_epoch_seconds(
        _truncate_to_seconds(time)
    )
    reason = (
        when(rlike(line, lit(fast_path_pattern)), None)
        .when(trim(line) == "", "blank")
        .when(size(split(line, ",")) != 1 + len(measures), "field_count")
        .when(~(is_decimal_number(time) & in_range), "bad_time")
    )
    for index, measure in enumerate(measures, start=1):
        reason = reason.when(
            ~is_decimal_number(_extract_field(line, index)), f"bad_{measure}"
        )
    return reason


def parse_lines(
    lines: DataFrame,
    measures: Sequence[str] = TICK_MEASURES,
    measure_type: DataType = FloatType(),
) -> DataFrame:
    """Add the rejection ``reason`` and the parsed ``time``, integer ``epoch_s`` and measures.

    The parsed values are only meaningful where ``reason`` is null.
    """
    value_columns = [
        _extract_field("line_text", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(series_schema(measures, measure_type))
    ]
    reason = compute_once(rejection_reason(measures)).alias("reason")
    epoch_s = _truncate_to_seconds(_extract_field("line_text", 0)).alias("epoch_s")
    return lines.select("*", reason).select("*", epoch_s, *value_columns)


def parse_valid_ticks(
    lines: DataFrame, measures: Sequence[str] = TICK_MEASURES
) -> DataFrame:
    """Parse valid trade lines to ``(line_id, venue, currency, epoch_s, <measures as floats>)``."""
    return _select_tick_columns(
        parse_lines(trade_file_lines(lines), measures).filter(_is_valid()), measures
    )


def get_rejected_lines(
    lines: DataFrame, measures: Sequence[str] = TICK_MEASURES
) -> DataFrame:
    """Return the rejected trade file lines, unchanged, each with its ``reason``."""
    parsed_df = parse_lines(trade_file_lines(lines), measures)
    return parsed_df.filter(~_is_valid()).select(*QUARANTINE_COLUMNS)


def split_ticks_and_rejects(
    lines: DataFrame, measures: Sequence[str] = TICK_MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`parse_valid_ticks` and :func:`get_rejected_lines` in a single file scan."""
    parsed_df = parse_lines(trade_file_lines(lines), measures).drop("time")
    valid_df, rejected_df = materialize_and_split(
        parsed_df, _is_valid(), kept_if_bad=["line_text"]
    )
    return _select_tick_columns(valid_df, measures), rejected_df.select(
        *QUARANTINE_COLUMNS
    )


def _is_valid() -> Column:
    return col("reason").isNull()


def _select_tick_columns(valid_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    suffix_length = length("currency") + len(FILE_SUFFIX)
    venue = left("file_name", length("file_name") - suffix_length).alias("venue")
    return valid_df.select("line_id", venue, "currency", "epoch_s", *measures)


def aggregate_tick_lines(
    lines: DataFrame, by: Sequence[str] = ("currency",)
) -> tuple[DataFrame, DataFrame]:
    """Split trade lines into ``(<by>, minute, n_trades, price_sum)`` totals and rejected lines.

    Decompression and parsing dominate the cost of a run, so both results come from a single scan:
    valid lines are aggregated by minute, and each rejected line forms its own group. Without a
    ``line_id``, as in a stream, duplicate rejects within a file become one row with ``n_copies``.
    """
    is_valid = _is_valid()
    parsed_df = parse_lines(trade_file_lines(lines), measure_type=DoubleType())
    rejected_line = struct(
        *(name for name in QUARANTINE_COLUMNS if name in parsed_df.columns)
    )
    agg_df = materialize(
        parsed_df.groupBy(
            *by,
            when(is_valid, floor(col("epoch_s") / MINUTE.seconds)).alias("minute"),
            when(~is_valid, rejected_line).alias("rejected"),
        ).agg(count("*").alias("n_trades"), F.sum("price").alias("price_sum"))
    )
    totals = agg_df.filter(col("rejected").isNull()).drop("rejected")
    count_columns = (
        [] if "line_id" in lines.columns else [col("n_trades").alias("n_copies")]
    )
    return totals, agg_df.filter(col("rejected").isNotNull()).select(
        "rejected.*", *count_columns
    )
