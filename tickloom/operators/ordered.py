"""Order-dependent transformations that avoid processing a key's full history in one task.

A window partitioned only by currency or venue sends all rows for a key to a single task. These
operators split each history into blocks, apply the window within each block, and propagate state
between blocks through one summary row per block.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    floor,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import Grain
from tickloom.workspace import materialize

_START = Window.unboundedPreceding

# Natural log of the maximum factor (about 1e43) by which a weight may grow in a smoothing block.
_MAX_LOG_GROWTH = 100
_MAX_SMOOTHING_BLOCK = 100_000


def latest_rows(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the ``ranking`` columns of each key's highest-ranked row, plus any ``totals``.

    Null ranks lowest and NaN highest. Using an aggregate instead of a window lets Spark
    partially deduplicate hot keys before the shuffle.
    """
    latest = F.max(struct(*ranking))
    return rows.groupBy(*keys).agg(
        *(latest[name].alias(name) for name in ranking), *totals
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    block_size: int,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Add ``last_<column>``: the column's latest non-null value at or before each row.

    ``order_col`` must be a non-null integer column that is unique within each key. ``rows`` is
    read twice, so checkpoint it if it is expensive to compute.
    """
    blocked = rows.withColumn("_block", floor_div(order_col, block_size))
    block_last_values = blocked.groupBy(*keys, "_block").agg(
        *(max_by(c, when(col(c).isNotNull(), col(order_col))).alias(c) for c in columns)
    )
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(_START, -1)
    )
    # Seed rows have a null order_col, so they sort first within their block.
    seed_rows = block_last_values.withColumns(
        {c: last(c, ignorenulls=True).over(preceding_blocks) for c in columns}
    )
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(_START, -1 if strictly_before else 0)
    )
    return (
        blocked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {f"last_{c}": last(c, ignorenulls=True).over(fill_window) for c in columns}
        )
        .filter(col(order_col).isNotNull())
        .drop("_block")
    )


def find_gaps(rows: DataFrame, key: str, threshold: Grain) -> DataFrame:
    """Return ``(<key>, gap_start, gap_end, gap_seconds)`` for ``ts`` gaps exceeding ``threshold``.

    Such a gap cannot fit inside one bucket of that length, so only each bucket's first and last
    timestamps are sorted. At hourly grain, that is 8,760 rows per key and year at any input size.
    """
    window = Window.partitionBy(key).orderBy(threshold.name)
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return (
        rows.filter(col("ts").isNotNull())
        .groupBy(key, threshold.of("ts"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
        .select(key, lag("last_ts").over(window).alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", gap_micros / 1e6)
        .filter(col("gap_seconds") > threshold.seconds)
    )


def rolling_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Compute rolling sums over the last ``width`` positions of ``order_col`` wherever they change.

    Each row is emitted twice: when it enters the window and, with ``leaving`` true, ``width``
    positions later. ``sum_cols`` maps output names to input columns; an empty window sums to 0.
    Each ``block`` is one window wide, so a window is a prefix of one block plus a suffix of the
    previous block. This runs in linear time and avoids subtraction, which would lose precision.
    """
    leaving = col("leaving")
    events = rows.withColumn(
        "leaving", explode(array(lit(False), lit(True)))
    ).withColumn(order_col, col(order_col) + leaving.cast("long") * width)
    block_window = Window.partitionBy(*keys, "block")
    prefix_window = block_window.orderBy(order_col).rangeBetween(_START, 0)
    suffix_window = block_window.orderBy(desc(order_col)).rangeBetween(_START, -1)

    def sum_over_window(column: str) -> Column:
        prefix_sum = F.sum(when(~leaving, col(column))).over(prefix_window)
        suffix_sum = F.sum(when(leaving, col(column))).over(suffix_window)
        return coalesce(prefix_sum, lit(0)) + coalesce(suffix_sum, lit(0))

    return events.withColumn("block", floor_div(order_col, width)).withColumns(
        {name: sum_over_window(column) for name, column in sum_cols.items()}
    )


def smooth_exponentially(
    rows: DataFrame, keys: Sequence[str], order_col: str, value_col: str, weight: float
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average of ``value_col``.

    The recurrence is ``weight * value + (1 - weight) * previous smoothed``, initialized with each
    key's first value. It is linear, so within a block it equals ``local contribution + decay *
    initial level``, and only the initial level is propagated between blocks.
    ``order_col`` must be an integer column that is unique within each key.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay_factor = 1 - weight
    block_size = min(
        math.ceil(_MAX_LOG_GROWTH / -math.log(decay_factor)), _MAX_SMOOTHING_BLOCK
    )
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(_START, 0)
    )
    decay = col("_decay")
    partials = materialize(
        rows.withColumn("_block", floor_div(order_col, block_size))
        .withColumn(
            "_decay", F.pow(lit(decay_factor), F.row_number().over(block_window))
        )
        .withColumn(
            "_own", decay * F.sum(weight * col(value_col) / decay).over(block_window)
        )
    )
    summaries = partials.groupBy(*keys, "_block").agg(
        min_by(value_col, order_col).alias("first"),
        max_by("_own", order_col).alias("own"),
        F.min(decay).alias("decay"),
    )
    return (
        partials.join(_block_initial_levels(summaries, keys), [*keys, "_block"])
        .withColumn("smoothed", col("_own") + decay * col("_incoming"))
        .select(*rows.columns, "smoothed")
    )


def _block_initial_levels(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's initial smoothed value by folding over its key's block summaries.

    The block count depends only on the range of positions: 554 for a year of minutes at weight 0.1.
    """
    sorted_blocks = array_sort(collect_list(struct("_block", "first", "own", "decay")))
    blocks = col("blocks")
    levels = aggregate(
        blocks,
        array(blocks[0]["first"]),
        lambda acc, block: array_append(
            acc, block["own"] + block["decay"] * element_at(acc, -1)
        ),
    )
    block_levels = arrays_zip(
        blocks["_block"].alias("_block"), levels.alias("_incoming")
    )
    return (
        summaries.groupBy(*keys)
        .agg(sorted_blocks.alias("blocks"))
        .select(*keys, inline(block_levels))
    )


def number_rows(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``, a 1-based global row number in ``order_by`` order, and the total ``n_rows``.

    The sort is range-partitioned, and checkpointed so that a retried task sees the same ranges.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    window = Window.orderBy("_range")
    n_preceding = coalesce(F.sum("size").over(window.rowsBetween(_START, -1)), lit(0))
    # One row per partition, which keeps both the unpartitioned window and the broadcast small.
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_id").alias("first_id"))
        .select(
            "_range",
            (n_preceding + 1 - col("first_id")).alias("_shift"),
            F.sum("size").over(Window.partitionBy()).alias("n_rows"),
        )
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        (col("_id") + col("_shift")).alias("row_no"), *rows.columns, "n_rows"
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    group_size: int,
) -> DataFrame:
    """Return the first ``limit`` rows per key in ``order_by`` order, with a 1-based ``row_no``.

    ``group_size`` estimates the row count of the largest key and affects only the query plan.
    Large keys are salted and ranked in two stages: within each salt bucket, then across the
    buckets' top rows. The bucket count is chosen so that both stages rank equally sized groups.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("row_no", row_number).filter(col("row_no") <= limit)

    n_salt_buckets = math.isqrt(group_size // limit)
    if n_salt_buckets > 1:
        salted = rows.withColumn("_heat", floor(rand(seed=0) * n_salt_buckets))
        rows = take_top_n(salted, *keys, "_heat").drop("_heat", "row_no")
    return take_top_n(rows, *keys)
