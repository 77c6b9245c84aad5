"""Convert per-currency trade totals into a blended USD price.

A *leg* is the aggregate of one currency's trades in one time bucket. Currency conversion happens
after aggregation, so individual trades are never joined to rates. The three currencies stay in
one long-format table, which replaces a chain of full outer joins with a ``groupBy``.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from tickloom.currencies import BASE_CURRENCY, CURRENCIES, FOREIGN_CURRENCIES
from tickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    Grain,
    epoch_day_to_date,
    hour_label,
    month_label,
)
from tickloom.operators.rates import (
    currency_quotes,
    held_rates,
    mean_rates,
    pair_of,
    filter_plausible_times,
)
from tickloom.operators.trades import (
    add_up,
    filter_blendable,
    bucket_totals,
    positive,
    trade_size,
)

MissingRate = Literal["zero", "drop"]


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def usd_legs(totals: DataFrame, rates: DataFrame, grain: Grain = MINUTE) -> DataFrame:
    """Add ``ratio`` and ``usd_sum`` to bucket totals. Both are null if the bucket has no rate."""
    ratio = when(col("currency") == BASE_CURRENCY, 1.0).otherwise(col("ratio"))
    return (
        totals.join(rates, ["currency", grain.name], "left")
        .withColumn("ratio", ratio)
        .withColumn("usd_sum", col("price_sum") * col("ratio"))
    )


def trade_usd_legs(
    trades: DataFrame, quotes: DataFrame, grain: Grain = MINUTE
) -> DataFrame:
    """Compute :func:`usd_legs` for blendable trades using each bucket's mean rate."""
    return usd_legs(
        bucket_totals(filter_blendable(trades), grain), mean_rates(quotes, grain), grain
    )


def blend(legs: DataFrame, grain: Grain = MINUTE) -> DataFrame:
    """Aggregate legs by time bucket into ``(<grain>, n_trades, n_unrated, usd_sum)``."""
    return legs.groupBy(grain.name).agg(
        F.sum("n_trades").alias("n_trades"),
        _sum_or_zero(when(col("ratio").isNull(), col("n_trades"))).alias("n_unrated"),
        _sum_or_zero("usd_sum").alias("usd_sum"),
    )


def blended_price(missing_rate: MissingRate = "zero") -> Column:
    """Return the mean USD price per trade for a row of :func:`blend`.

    With ``"zero"``, trades without a rate contribute 0 but stay in the denominator, which biases
    the price down; the published market tables use this mode. With ``"drop"``, they are excluded.
    """
    denominators = {"zero": col("n_trades"), "drop": col("n_trades") - col("n_unrated")}
    return try_divide("usd_sum", denominators[missing_rate]).alias("price")


def positive_usd_sums(
    trades: DataFrame, quotes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(minute, <by>, n_trades, usd_sum)`` for trades with a positive price and rate.

    Prices derived from these sums are safe to use as divisors.
    """
    totals = bucket_totals(positive(filter_blendable(trades)), by=by)
    legs = usd_legs(totals, mean_rates(quotes)).filter(col("ratio") > 0)
    return add_up(legs.select("minute", *by, "n_trades", "usd_sum"), ["minute", *by])


def factor_stats() -> list[Column]:
    """Return mean, min and max aggregates of ``factor``, a ratio of two prices or rates."""
    return [
        avg("factor").alias("mean_factor"),
        F.min("factor").alias("low_factor"),
        F.max("factor").alias("high_factor"),
    ]


def blend_with_fallback(legs: DataFrame, hourly_quotes: DataFrame) -> DataFrame:
    """Aggregate like :func:`blend`, using the mean hourly rate for minute legs without a rate.

    ``n_fallback`` counts the trades converted at the fallback rate.
    """
    hourly_rates = mean_rates(hourly_quotes, HOUR).withColumnRenamed(
        "ratio", "hour_ratio"
    )
    ratio = coalesce("ratio", "hour_ratio")
    uses_fallback = col("ratio").isNull() & ratio.isNotNull()
    n_trades = col("n_trades")
    return (
        legs.withColumn("hour", HOUR.of_bucket(MINUTE))
        .join(hourly_rates, ["currency", "hour"], "left")
        .groupBy("minute")
        .agg(
            F.sum(n_trades).alias("n_trades"),
            _sum_or_zero(when(uses_fallback, n_trades)).alias("n_fallback"),
            _sum_or_zero(when(ratio.isNull(), n_trades)).alias("n_unrated"),
            _sum_or_zero(col("price_sum") * ratio).alias("usd_sum"),
        )
    )


def provider_differences(
    minute_quotes: DataFrame, hourly_quotes: DataFrame
) -> DataFrame:
    """Summarize the ratio of hourly quotes to the same hour's minute quotes, per pair and day."""
    reference_rates, other_rates = (
        mean_rates(quotes.filter(col("ratio") > 0), HOUR)
        for quotes in (filter_plausible_times(minute_quotes), hourly_quotes)
    )
    return (
        reference_rates.join(
            other_rates.withColumnRenamed("ratio", "other_ratio"), ["currency", "hour"]
        )
        .withColumn("factor", col("other_ratio") / col("ratio"))
        .groupBy("currency", DAY.of_bucket(HOUR))
        .agg(count("*").alias("n_hours"), *factor_stats())
        .withColumns({"currency": pair_of(), "day": epoch_day_to_date()})
        .withColumnsRenamed({"currency": "pair", "day": "rate_date"})
    )


def pivot_legs_by_currency(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pivot each minute's trade count and USD sum by currency and add the blended ``price``.

    NaN prices and rates are not filtered out. They propagate to the leg's sum, which is then set
    to 0, as it is for a leg with no trades or no rate.
    """
    eligible = trades.filter(col("currency").isin(*CURRENCIES))
    eligible = eligible.filter(col("ts").isNotNull() & col("price").isNotNull())
    rates = (
        currency_quotes(quotes)
        .groupBy("currency", MINUTE.of_epoch("epoch_s"))
        .agg(avg("ratio").alias("ratio"))
    )
    legs = usd_legs(bucket_totals(eligible), rates).fillna(0.0, ["usd_sum"])
    currency_aggs = [
        _sum_or_zero(when(col("currency") == code, col(measure))).alias(
            prefix + code.lower()
        )
        for prefix, measure in (("n_", "n_trades"), ("sum_", "usd_sum"))
        for code in CURRENCIES
    ]
    price = F.sum("usd_sum") / F.sum("n_trades")
    return legs.groupBy("minute").agg(*currency_aggs, price.alias("price"))


def legs_at_held_rates(
    trades: DataFrame, quotes: DataFrame, validity: Grain = HOUR
) -> DataFrame:
    """Return foreign minute legs with ``n_rates``, applying each quote for ``validity``."""
    legs = bucket_totals(filter_blendable(trades, FOREIGN_CURRENCIES))
    intervals = held_rates(quotes, validity).withColumnRenamed(
        "currency", "quoted_currency"
    )
    join_condition = (
        (col("currency") == col("quoted_currency"))
        & (validity.of_bucket(MINUTE) == col(validity.name))
        & col("minute").between(col("first_minute"), col("last_minute"))
    )
    return legs.join(intervals, join_condition, "left").select(
        "currency",
        "minute",
        "n_trades",
        coalesce("n_rates", lit(0)).alias("n_rates"),
        "ratio",
        (col("price_sum") * col("ratio")).alias("usd_sum"),
    )


def volume_weighted_price(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return ``(minute, n_trades, volume, vwap, mean_price)`` with prices in USD.

    Only trades with a positive size and an exchange rate are included.
    """
    size = trade_size()
    totals = (
        filter_blendable(trades)
        .filter(size > 0)
        .groupBy("currency", MINUTE.of("ts"))
        .agg(
            count("*").alias("n_trades"),
            F.sum("price").alias("price_sum"),
            F.sum(size).alias("volume"),
            F.sum(col("price") * size).alias("turnover"),
        )
    )
    return (
        usd_legs(totals, mean_rates(quotes))
        .filter(col("ratio").isNotNull())
        .groupBy("minute")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("volume").alias("volume"),
            (F.sum(col("turnover") * col("ratio")) / F.sum("volume")).alias("vwap"),
            (F.sum("usd_sum") / F.sum("n_trades")).alias("mean_price"),
        )
    )


def roll_up(minute_legs: DataFrame) -> DataFrame:
    """Compute the blended price per hour, day, month and overall, weighted by trade count."""
    hourly_totals = blend(minute_legs.withColumn("hour", HOUR.of_bucket(MINUTE)), HOUR)
    day = DAY.of_bucket(HOUR)
    labels = {
        "hour": hour_label(),
        "day": epoch_day_to_date(day).cast("string"),
        "month": month_label(day),
        "all": lit("all"),
    }
    periods = map_from_arrays(lit(list(labels)), array(*labels.values()))
    return (
        hourly_totals.select("*", explode(periods).alias("grain", "period_label"))
        .groupBy("grain", "period_label")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_trades", "n_unrated", "usd_sum"))
        )
        .select("grain", "period_label", "n_trades", "n_unrated", blended_price())
    )


def premiums(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare quoted rates with those implied by coin prices, per foreign currency and hour."""
    is_base = col("currency") == BASE_CURRENCY
    mean_price = col("price_sum") / col("n_trades")
    base_price = F.max(when(is_base, mean_price)).over(Window.partitionBy("hour"))
    return (
        bucket_totals(positive(filter_blendable(trades)), HOUR)
        .withColumn("implied_ratio", base_price / mean_price)
        .filter(~is_base & col("implied_ratio").isNotNull())
        .join(mean_rates(quotes, HOUR), ["currency", "hour"], "left")
        .select(
            "currency",
            HOUR.start(),
            "implied_ratio",
            col("ratio").alias("market_ratio"),
            try_divide("ratio", "implied_ratio").alias("premium_factor"),
        )
    )
