"""Hourly blended prices for every combination of provider quotes.

Each hour yields a Cartesian product of quotes, so the output row count is computed up front.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tickloom.currencies import BASE_CURRENCY, FOREIGN_CURRENCIES
from tickloom.functions.time import HOUR
from tickloom.operators.joins import with_join_hint
from tickloom.operators.prices import blended_price
from tickloom.operators.rates import finite_quotes, rate_totals
from tickloom.workspace import materialize

RESULT_ROWS_PER_TASK = 1_000_000


def price_per_quote(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute ``(hour, price)`` from hourly totals for every combination of quotes.

    Each combination has one quote per traded currency. A currency without quotes contributes 0,
    but its trades are still counted. Rows for the most quoted currency are distributed across
    tasks and then joined to those of the other currencies.
    """
    hourly_totals = materialize(_pivot_by_currency(totals, quotes))
    counts_df = hourly_totals.agg(
        count("*").alias("hours"),
        F.sum(math.prod(col(f"n_{code}") for code in FOREIGN_CURRENCIES)).alias(
            "result"
        ),
        *(F.sum(f"n_{code}").alias(code) for code in FOREIGN_CURRENCIES),
    )
    counts = counts_df.fillna(0).first()
    most_quoted, *other_currencies = sorted(
        FOREIGN_CURRENCIES, key=lambda code: -counts[code]
    )
    combinations = _expand_by_quotes(hourly_totals, counts.hours, quotes, most_quoted)
    if counts.result > RESULT_ROWS_PER_TASK:
        combinations = combinations.repartition(
            math.ceil(counts.result / RESULT_ROWS_PER_TASK)
        )
    for code in other_currencies:
        usd_sums = _expand_by_quotes(hourly_totals, counts.hours, quotes, code).select(
            "hour", code
        )
        combinations = combinations.join(with_join_hint(usd_sums, counts[code]), "hour")
    usd_sum = sum(map(col, FOREIGN_CURRENCIES), col(BASE_CURRENCY))
    return combinations.withColumn("usd_sum", usd_sum).select("hour", blended_price())


def _pivot_by_currency(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pivot hourly price sums and quote counts by currency, using null and 1 if unquoted."""

    def sum_for_currency(code: str, value: Column) -> Column:
        return F.sum(when(col("currency") == code, value))

    price_sum = col("price_sum")
    n_rates = col("n_rates")
    return (
        totals.join(rate_totals(quotes, HOUR), ["currency", "hour"], "left")
        .groupBy("hour")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            coalesce(sum_for_currency(BASE_CURRENCY, price_sum), lit(0.0)).alias(
                BASE_CURRENCY
            ),
            *(
                sum_for_currency(code, when(n_rates > 0, price_sum)).alias(code)
                for code in FOREIGN_CURRENCIES
            ),
            *(
                coalesce(sum_for_currency(code, n_rates), lit(1)).alias(f"n_{code}")
                for code in FOREIGN_CURRENCIES
            ),
        )
    )


def _expand_by_quotes(
    hourly_totals: DataFrame, n_hours: int, quotes: DataFrame, code: str
) -> DataFrame:
    """Return one row per hour and quote of ``code``, with that currency's sum converted to USD.

    Hours without quotes get a single row with a sum of 0.
    """
    hourly_totals = hourly_totals.select("hour", "n_trades", BASE_CURRENCY, code)
    converted = (
        finite_quotes(quotes)
        .filter(col("currency") == code)
        .select(HOUR.of_epoch("epoch_s"), "ratio")
        .join(with_join_hint(hourly_totals.dropna(subset=code), n_hours), "hour")
        .withColumn(code, col(code) * col("ratio"))
        .drop("ratio")
    )
    return converted.unionByName(
        hourly_totals.filter(col(code).isNull()).withColumn(code, lit(0.0))
    )
