"""Price statistics that are robust to outliers such as mistyped trades: medians and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, percentile_approx

from tickloom.functions.numbers import is_finite
from tickloom.functions.time import DAY, HOUR, epoch_day_to_date
from tickloom.operators.joins import lookup_join
from tickloom.operators.trades import positive, filter_priced

# The relative rank error of an approximate quantile is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
OUTLIER_FACTOR = 2.0

_HOUR_KEYS = ["currency", "hour"]


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return ``(<keys>, median)`` with each group's exact lower median, at rank ``ceil(n / 2)``.

    No group is fully sorted or collected. Approximate quantiles bound the median; a second scan
    counts the rows below the bounds and keeps only the distinct values within them, which are
    under 0.1% of the group.
    """
    margin = 4 / accuracy
    bounds = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
        ceil(count(value_col) / 2).alias("position"),
    )
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    # Clamp smaller values to the lower bound so they are counted in a single row.
    counts = (
        lookup_join(df, bounds, keys)
        .filter(col(value_col) <= upper_bound)
        .groupBy(*keys, "position", greatest(value_col, lower_bound).alias("median"))
        .agg(count("*").alias("n"))
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("median"))
    return (
        counts.withColumn("beyond", cumulative_count - col("position"))
        .filter((col("beyond") >= 0) & (col("beyond") < col("n")))
        .select(*keys, "median")
    )


def _flag_outliers(trades: DataFrame, factor: float) -> DataFrame:
    """Add the ``median`` per currency and hour and an ``is_outlier`` flag to priced trades."""
    priced = filter_priced(trades).withColumn("hour", HOUR.of("ts"))
    price, median = col("price"), col("median")
    with_median = lookup_join(
        priced, lower_medians(priced, _HOUR_KEYS, "price"), _HOUR_KEYS
    )
    return with_median.withColumn(
        "is_outlier", (price > median * factor) | (price < median / factor)
    )


def find_outliers(trades: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return trades more than ``factor`` times above or below their currency's hourly median."""
    outliers = _flag_outliers(trades, factor).filter("is_outlier")
    return outliers.select(
        "trade_id",
        "venue",
        "currency",
        "ts",
        "price",
        col("median").alias("median_price"),
    )


def remove_outliers(trades: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return priced trades, excluding those reported by :func:`find_outliers`."""
    return (
        _flag_outliers(trades, factor).filter(~col("is_outlier")).select(trades.columns)
    )


def implausible_prices(minutes: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return minute rows whose price is inconsistent with their dominance and market cap.

    Dominance times market cap is the coin's own market cap, and its supply is nearly constant
    within a day. The daily median ratio of price to that cap thus yields an ``expected_price``.
    """
    coin_cap = col("dominance") * col("cap")
    expected = col("expected_price")
    unit_prices = minutes.filter((coin_cap > 0) & is_finite(coin_cap)).withColumns(
        {"day": DAY.of_epoch("epoch_s"), "unit_price": col("price") / coin_cap}
    )
    return (
        lookup_join(
            unit_prices, lower_medians(unit_prices, ["day"], "unit_price"), ["day"]
        )
        .select(*minutes.columns, (col("median") * coin_cap).alias("expected_price"))
        .filter(F.abs(col("price") - expected) > tolerance * F.abs(expected))
    )


def daily_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the approximate median and tail percentiles of price per currency and day."""
    quantiles = percentile_approx("price", list(QUANTILES.values()), SKETCH_ACCURACY)
    return (
        positive(trades)
        .groupBy("currency", epoch_day_to_date(DAY.of("ts")).alias("trade_date"))
        .agg(
            count("*").alias("n_trades"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
