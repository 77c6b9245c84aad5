"""Exchange rate operators: bucket averages, upsampling, gap detection and forward filling.

``quotes`` are rows of ``(pair, epoch_s, ratio)``, with ``ratio`` in USD per unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    substring,
    try_divide,
    unix_seconds,
    when,
)

from tickloom.currencies import BASE_CURRENCY, FOREIGN_CURRENCIES, PAIRS
from tickloom.functions.numbers import is_finite
from tickloom.functions.time import (
    DAY,
    MINUTE,
    MINUTES_PER_DAY,
    Grain,
    is_epoch_seconds,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import forward_fill, rolling_sums
from tickloom.operators.trades import filter_blendable
from tickloom.workspace import materialize


def currency_quotes(quotes: DataFrame) -> DataFrame:
    """Return timestamped quotes for the supported pairs as ``(currency, epoch_s, ratio)``."""
    supported = quotes.filter(col("pair").isin(*PAIRS) & col("epoch_s").isNotNull())
    return supported.select(
        substring("pair", 1, 3).alias("currency"), "epoch_s", "ratio"
    )


def finite_quotes(quotes: DataFrame) -> DataFrame:
    """Return the :func:`currency_quotes` that have a finite ratio."""
    return currency_quotes(quotes).filter(is_finite("ratio"))


def filter_plausible_times(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose timestamp is in a plausible range for epoch seconds."""
    return quotes.filter(is_epoch_seconds(col("epoch_s")))


def quotes_during(quotes: DataFrame, minutes: DataFrame) -> DataFrame:
    """Filter quotes to the time range of ``minutes``, allowing predicate pushdown."""
    first_minute, last_minute = (
        minutes.agg(F.min("minute"), F.max("minute")).fillna(0).first()
    )
    seconds = MINUTE.seconds
    return quotes.filter(
        col("epoch_s").between(first_minute * seconds, (last_minute + 1) * seconds - 1)
    )


def pair_of(currency: Column | str = "currency") -> Column:
    """Return the pair symbol for converting ``currency`` to the base currency."""
    return concat(currency, lit(BASE_CURRENCY)).alias("pair")


def rate_totals(quotes: DataFrame, grain: Grain = MINUTE) -> DataFrame:
    """Aggregate finite quotes into ``(currency, <grain>, n_rates, ratio_sum)``."""
    return (
        finite_quotes(quotes)
        .groupBy("currency", grain.of_epoch("epoch_s"))
        .agg(count("*").alias("n_rates"), F.sum("ratio").alias("ratio_sum"))
    )


def mean_ratio() -> Column:
    """Return the mean rate for a row of :func:`rate_totals`."""
    return (col("ratio_sum") / col("n_rates")).alias("ratio")


def mean_rates(quotes: DataFrame, grain: Grain = MINUTE) -> DataFrame:
    """Return mean rates as ``(currency, <grain>, ratio)``. Unique keys prevent join fan-out."""
    return rate_totals(quotes, grain).select("currency", grain.name, mean_ratio())


def forward_filled_rates(quotes: DataFrame, minutes: DataFrame) -> DataFrame:
    """Forward-fill :func:`mean_rates` to each ``(currency, minute)`` that has no rate."""
    keys = ["currency", "minute"]
    minute_rates = materialize(
        finite_quotes(filter_plausible_times(quotes))
        .select("currency", MINUTE.of_epoch("epoch_s"), "ratio")
        .unionByName(minutes.select(keys), allowMissingColumns=True)
        .groupBy(keys)
        .agg(avg("ratio").alias("ratio"))
    )
    filled = forward_fill(
        minute_rates, ["currency"], "minute", ["ratio"], MINUTES_PER_DAY
    )
    return filled.select(*keys, col("last_ratio").alias("ratio"))


def upsample(df: DataFrame, coarse: Grain, fine: Grain) -> DataFrame:
    """Repeat each row at every ``fine`` step of the ``coarse`` interval starting at ``epoch_s``.

    Timestamps are not aligned and overlapping rows are not merged, so there is no shuffle.
    """
    offsets = sequence(lit(0), lit(coarse.seconds - 1), lit(fine.seconds))
    return (
        df.withColumn("_step", explode(offsets))
        .withColumn("epoch_s", col("epoch_s") + col("_step"))
        .drop("_step")
    )


def held_rates(quotes: DataFrame, validity: Grain) -> DataFrame:
    """Compute the rolling mean rate, applying each quote for ``validity`` from its own minute.

    Returns ``(currency, <validity>, first_minute, last_minute, n_rates, ratio)``: non-overlapping
    intervals, each within one ``validity`` bucket. There are at most two per quoted minute,
    whereas upsampling each quote would produce 60 rows for an hour and 1,440 for a day.
    """
    window_size = validity.seconds // MINUTE.seconds
    minute = col("minute")
    # Add a zero-weight quote at the start of the bucket to force an interval boundary there.
    sentinel = struct(
        (validity.of_bucket(MINUTE) * window_size).alias("minute"),
        lit(0).alias("n_rates"),
        lit(0.0).alias("ratio_sum"),
    )
    interval_starts = rate_totals(quotes).select(
        "currency", inline(array(struct("minute", "n_rates", "ratio_sum"), sentinel))
    )
    sum_columns = {"n_rates": "n_rates", "ratio_sum": "ratio_sum"}
    next_boundary = lead(minute).over(
        Window.partitionBy("currency", "block").orderBy(minute)
    )
    return (
        rolling_sums(interval_starts, ["currency"], "minute", window_size, sum_columns)
        .select(
            "currency",
            col("block").alias(validity.name),
            minute.alias("first_minute"),
            (coalesce(next_boundary, (col("block") + 1) * window_size) - 1).alias(
                "last_minute"
            ),
            "n_rates",
            try_divide("ratio_sum", "n_rates").alias("ratio"),
        )
        .filter((col("n_rates") > 0) & (col("first_minute") <= col("last_minute")))
    )


def held_minute_quotes(quotes: DataFrame, validity: Grain) -> DataFrame:
    """Explode :func:`held_rates` into exactly one quote per pair and covered minute."""
    # Repartition first: the few intervals would coalesce into one task but explode to many rows.
    n_partitions = quotes.sparkSession.sparkContext.defaultParallelism
    return (
        held_rates(quotes, validity)
        .repartition(n_partitions, "first_minute")
        .withColumn("minute", explode(sequence("first_minute", "last_minute")))
        .select(pair_of(), (col("minute") * MINUTE.seconds).alias("epoch_s"), "ratio")
    )


def rate_gaps(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Find gaps between quoted minutes and count the trades in each gap."""
    quote_minutes = finite_quotes(filter_plausible_times(quotes)).select(
        "currency", MINUTE.of_epoch("epoch_s"), lit(True).alias("is_quote")
    )
    trade_minutes = filter_blendable(trades, FOREIGN_CURRENCIES).select(
        "currency", MINUTE.of("ts"), lit(False).alias("is_quote")
    )
    minutes = materialize(
        quote_minutes.unionByName(trade_minutes)
        .groupBy("currency", "minute")
        .agg(
            when(bool_or("is_quote"), col("minute")).alias("rated"),
            count_if(~col("is_quote")).alias("n_trades"),
        )
    )
    # Rows that share the same previous quoted minute form one gap plus the minute that ends it.
    filled = forward_fill(
        minutes,
        ["currency"],
        "minute",
        ["rated"],
        MINUTES_PER_DAY,
        strictly_before=True,
    )
    n_unconverted = when(col("rated").isNull(), col("n_trades")).otherwise(0)
    return (
        filled.groupBy("currency", (col("last_rated") + 1).alias("first_minute"))
        .agg(F.max("rated").alias("end_minute"), F.sum(n_unconverted).alias("n_trades"))
        .filter(col("end_minute") > col("first_minute"))
        .select(
            pair_of(),
            MINUTE.start(col("first_minute")).alias("gap_start"),
            MINUTE.start(col("end_minute")).alias("gap_end"),
            (col("end_minute") - col("first_minute")).alias("n_minutes"),
            "n_trades",
        )
    )


def convert_at_last_known_rate(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``rate_epoch_s`` and ``usd_price`` to each foreign trade using the last known quote.

    This as-of join avoids sorting the trades. Each traded minute is split into a few constant-rate
    intervals; trades are joined on currency and minute, then filtered to the matching interval.
    """
    foreign_trades = filter_blendable(trades, FOREIGN_CURRENCIES).withColumn(
        "minute", MINUTE.of("ts")
    )
    intervals = _rate_intervals(foreign_trades.select("currency", "minute"), quotes)
    return (
        lookup_join(foreign_trades, intervals, ["currency", "minute"])
        .filter(unix_seconds("ts").between(col("first_second"), col("last_second")))
        .select(
            *trades.columns,
            "rate_epoch_s",
            (col("price") * col("ratio")).alias("usd_price")
        )
    )


def _rate_intervals(minutes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Split each ``(currency, minute)`` at quote times into intervals with their effective rate."""
    minute_starts = minutes.select(
        "currency", (col("minute") * MINUTE.seconds).alias("epoch_s")
    )
    second = col("epoch_s")
    boundaries = materialize(
        finite_quotes(filter_plausible_times(quotes))
        .unionByName(minute_starts, allowMissingColumns=True)
        .groupBy("currency", second)
        .agg(
            avg("ratio").alias("ratio"),
            when(count("ratio") > 0, second).alias("quoted"),
        )
    )
    minute = MINUTE.of_epoch(second)
    next_boundary = lead(second).over(
        Window.partitionBy("currency", minute).orderBy(second)
    )
    return forward_fill(
        boundaries, ["currency"], "epoch_s", ["quoted", "ratio"], DAY.seconds
    ).select(
        "currency",
        minute,
        second.alias("first_second"),
        (coalesce(next_boundary, (minute + 1) * MINUTE.seconds) - 1).alias(
            "last_second"
        ),
        col("last_quoted").alias("rate_epoch_s"),
        col("last_ratio").alias("ratio"),
    )
