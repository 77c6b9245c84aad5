"""Readers for a venue's own CSV exports: numbered files with a header and ISO timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    timestamp_millis,
    trim,
    when,
)

from tickloom.currencies import BASE_CURRENCY
from tickloom.functions.columns import compute_once
from tickloom.functions.numbers import is_decimal_number
from tickloom.functions.time import parse_iso_millis, seconds_text
from tickloom.sources.files import read_csv_by_header
from tickloom.sources.tables import is_landed_table, read_landed_table
from tickloom.workspace import materialize


def read_vendor_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read exports as ``vendor_trades`` rows, from a landed table or from files matching a glob.

    Files must have the columns ``timestamp``, ``price`` and ``amount``, in any order. ``file_no``
    is the last number in the file name.
    """
    if is_landed_table(location):
        return read_landed_table(spark, location, "vendor_trades")
    return read_csv_by_header(spark, location, ["timestamp", "price", "amount"]).select(
        monotonically_increasing_id().alias("record_id"),
        regexp_extract("file_name", r"([0-9]+)[^0-9]*\z", 1)
        .try_cast("int")
        .alias("file_no"),
        col("timestamp").alias("time_text"),
        col("price").alias("price_text"),
        col("amount").alias("amount_text"),
    )


def convert_exports(exports: DataFrame) -> DataFrame:
    """Add ``epoch_ms`` and either a ``tick_line`` in trade file format or a rejection ``reason``.

    Only the timestamp is reformatted. Price and amount remain strings to preserve precision.
    """
    epoch_ms = col("epoch_ms")
    reason = (
        when(epoch_ms.isNull() | (epoch_ms < 0), "bad_time")
        .when(~is_decimal_number(col("price_text")), "bad_price")
        .when(~is_decimal_number(col("amount_text")), "bad_amount")
    )
    line = concat_ws(",", seconds_text(epoch_ms), "price_text", "amount_text")
    return (
        exports.withColumn(
            "epoch_ms", compute_once(parse_iso_millis(trim("time_text")))
        )
        .withColumn("reason", reason)
        .withColumn("tick_line", when(col("reason").isNull(), line))
    )


def parse_exported_trades(
    exports: DataFrame, currency: str = BASE_CURRENCY
) -> DataFrame:
    """The good records as ``(currency, ts, price, amount)``."""
    valid_df = convert_exports(exports).filter(col("reason").isNull())
    return valid_df.select(
        lit(currency).alias("currency"),
        timestamp_millis("epoch_ms").alias("ts"),
        col("price_text").try_cast("double").alias("price"),
        col("amount_text").try_cast("double").alias("amount"),
    )


def deduplicate_across_exports(records: DataFrame) -> DataFrame:
    """Deduplicate converted records that appear in more than one export.

    Identical lines within one export are separate fills and are all kept. A line found in several
    exports is kept from the one with the most occurrences, with ties broken by lowest ``file_no``.
    """
    rank_window = Window.partitionBy("tick_line").orderBy(desc("count"), "file_no")
    # Materialize first, so both join inputs are plain shuffles and a skewed key can be split.
    duplicates = materialize(
        records.groupBy("tick_line", "file_no")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") > 1)
        .select(col("tick_line").alias("repeat"), col("file_no").alias("repeated_in"))
    )
    is_same_export = col("file_no").eqNullSafe(col("repeated_in"))
    is_duplicate = (col("tick_line") == col("repeat")) & is_same_export
    return records.join(duplicates, is_duplicate, "left_anti")
