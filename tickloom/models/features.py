"""Build price model examples from the minute table and split them into training and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, year

from tickloom.functions.columns import compute_once
from tickloom.functions.numbers import is_finite
from tickloom.functions.time import (
    DAY,
    FIVE_MINUTES,
    epoch_day_to_date,
    parse_minute_label,
)
from tickloom.workspace import materialize

FEATURES = ("epoch_s", "dominance", "cap")
LABEL = "price"

N_FOLDS = 5
TEST_FOLD = 0


def with_epoch(df: DataFrame) -> DataFrame:
    """Add ``epoch_s``, the start of ``minute_text``; null for headers and invalid timestamps."""
    return df.withColumn(
        "epoch_s", compute_once(parse_minute_label(col("minute_text")))
    )


def _rejection_reason() -> Column:
    reason = when(col("epoch_s").isNull(), "bad_minute")
    for name in ("dominance", "cap", LABEL):
        reason = reason.when(col(name).isNull() | ~is_finite(name), f"no_{name}")
    return reason


def build_examples(df: DataFrame) -> DataFrame:
    """Return rows that have all features and a price, as ``(row_id, <features>, price)``."""
    return (
        with_epoch(df)
        .filter(_rejection_reason().isNull())
        .select("row_id", *FEATURES, LABEL)
    )


def unlabeled_rows(df: DataFrame) -> DataFrame:
    """Return rows that have all features but no price, as ``(row_id, <features>)``."""
    return (
        with_epoch(df)
        .filter(_rejection_reason() == f"no_{LABEL}")
        .select("row_id", *FEATURES)
    )


def split_examples_and_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid examples (see :func:`build_examples`) and rejects in one scan.

    Each rejected row has a ``reason`` naming the first check it failed.
    """
    validated = materialize(with_epoch(df).withColumn("reason", _rejection_reason()))
    is_valid = col("reason").isNull()
    return (
        validated.filter(is_valid).select("row_id", *FEATURES, LABEL),
        validated.filter(~is_valid).select(*df.columns, "reason"),
    )


def fold() -> Column:
    """Assign examples to folds round-robin by five-minute bucket.

    Unlike a random split, this is deterministic, keeps duplicates of a minute in the same fold,
    and never reassigns existing rows when new ones are added.
    """
    return (
        pmod(FIVE_MINUTES.of_epoch("epoch_s"), lit(N_FOLDS)).cast("int").alias("fold")
    )


def is_test() -> Column:
    """Return whether an example is in the held-out test fold."""
    return (fold() == TEST_FOLD).alias("is_test")


def split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets."""
    return examples.filter(~is_test()), examples.filter(is_test())


def example_time() -> Column:
    """Return an example's minute as the timestamp column ``ts``."""
    return timestamp_seconds("epoch_s").alias("ts")


def example_year() -> Column:
    """Return an example's UTC year as ``price_year``."""
    return year(epoch_day_to_date(DAY.of_epoch("epoch_s"))).alias("price_year")
