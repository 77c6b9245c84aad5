"""Sigma clipping: an hourly mean price from which far-off trades are dropped again and again.

The trades are scanned once, into counts per distinct price. An hour with few distinct prices is
then clipped to the end inside one task. A crowded hour never goes to one task: each of its clips
is an aggregate and a join that all tasks share.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, sqrt

from tickloom.functions.time import HOUR
from tickloom.operators.joins import lookup_join, with_join_hint
from tickloom.operators.trades import positive
from tickloom.workspace import materialize

# A trade is clipped if it lies further from the mean than both of these allow.
ALLOWED_DEVIATIONS = 3.0
ALLOWED_SHARE_OF_MEAN = 0.001
MAX_CLIPS = 10

MAX_PRICES_PER_TASK = 200_000

# One price among nine equal ones is exactly three deviations out; rounding must not tip it over.
_TIE_MARGIN = 1 + 1e-9
_KEYS = ["currency", "hour"]


def clipped_means(trades: DataFrame, max_clips: int = MAX_CLIPS) -> DataFrame:
    """Per currency and hour: trades, kept trades, clips that dropped any, and the kept mean."""
    prices = materialize(
        positive(trades)
        .groupBy("currency", HOUR.of("ts"), "price")
        .agg(count("*").alias("n"))
    )
    sizes = prices.groupBy(_KEYS).count()
    crowded = sizes.filter(col("count") > MAX_PRICES_PER_TASK).select(_KEYS)
    if n_crowded := crowded.count():
        crowded = with_join_hint(materialize(crowded), n_crowded)
        few, many = (
            prices.join(crowded, _KEYS, how) for how in ("left_anti", "left_semi")
        )
        hours = _clip_in_tasks(few, max_clips).unionByName(
            _clip_across_tasks(many, max_clips)
        )
    else:
        hours = _clip_in_tasks(prices, max_clips)
    return hours.select(
        "currency",
        HOUR.start(),
        "n_trades",
        "n_kept",
        col("n_clips").alias("n_rounds"),
        "price",
    )


def _clip_in_tasks(prices: DataFrame, max_clips: int) -> DataFrame:
    """All clips of an hour at once, on its at most ``MAX_PRICES_PER_TASK`` prices."""

    def clip(key: tuple[pa.Scalar, pa.Scalar], hour: pa.Table) -> pa.Table:
        price = hour["price"].to_numpy()
        n = hour["n"].to_numpy()
        n_trades = n.sum()
        for n_clips in range(max_clips + 1):
            mean = np.average(price, weights=n)
            deviation = np.sqrt(np.average((price - mean) ** 2, weights=n))
            allowed = max(ALLOWED_DEVIATIONS * deviation, ALLOWED_SHARE_OF_MEAN * mean)
            far = np.abs(price - mean) > allowed * _TIE_MARGIN
            if n_clips == max_clips or not far.any():
                break
            price, n = price[~far], n[~far]
        values = (*key, n_trades, n.sum(), np.int32(n_clips), mean)
        names = [*_KEYS, "n_trades", "n_kept", "n_clips", "price"]
        return pa.table([[value] for value in values], names)

    schema = "currency string, hour long, n_trades long, n_kept long, n_clips int, price double"
    return prices.groupBy(_KEYS).applyInArrow(clip, schema)


def _clip_across_tasks(prices: DataFrame, max_clips: int) -> DataFrame:
    """One job per clip, over the hours that have not settled. Only their statistics are stored."""
    still_kept = col("price").between(col("low"), col("high")) & ~_is_outlier("price")
    kept, stages = prices, []
    for n_clips in range(max_clips + 1):
        stage = materialize(_clipping_stats(kept))
        stages.append(stage.withColumn("n_clips", lit(n_clips)))
        unsettled = stage.filter(_is_outlier("low") | _is_outlier("high"))
        if not (n_unsettled := unsettled.count()):
            break
        kept = prices.join(with_join_hint(unsettled, n_unsettled), _KEYS).filter(
            still_kept
        )
    return (
        reduce(DataFrame.unionByName, stages)
        .groupBy(_KEYS)
        .agg(
            F.max("n_kept").alias("n_trades"),
            F.max("n_clips").alias("n_clips"),
            F.min("n_kept").alias("n_kept"),
            max_by("mean", "n_clips").alias("price"),
        )
    )


def _clipping_stats(prices: DataFrame) -> DataFrame:
    """What a clip must know of each hour's kept prices."""
    n, price = col("n"), col("price")
    means = prices.groupBy(_KEYS).agg((F.sum(n * price) / F.sum(n)).alias("mean"))
    # Squares of centred values, as within a task: raw squares would lose most of their digits.
    mean = col("mean")
    deviation = sqrt(F.sum(n * (price - mean) ** 2) / F.sum(n))
    allowed = greatest(ALLOWED_DEVIATIONS * deviation, ALLOWED_SHARE_OF_MEAN * mean)
    return (
        lookup_join(prices.select(*_KEYS, price, n), means, _KEYS)
        .groupBy(*_KEYS, mean)
        .agg(
            F.sum(n).alias("n_kept"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            allowed.alias("allowed"),
        )
    )


def _is_outlier(price: str) -> Column:
    return F.abs(col(price) - col("mean")) > col("allowed") * _TIE_MARGIN
