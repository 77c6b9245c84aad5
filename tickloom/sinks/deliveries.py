"""Idempotent loading: detect new deliveries using the receipts of those already merged."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnull,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.operators.joins import with_join_hint
from tickloom.workspace import materialize

_MAX_DELIVERIES_IN_ERROR = 5


class ChangedDeliveryError(ValueError):
    """A previously merged delivery was received again with different rows."""


class NewDeliveries(NamedTuple):
    """The rows to merge and the receipts to store in the same commit."""

    rows: DataFrame
    receipts: DataFrame


def find_new_deliveries(
    input_df: DataFrame, delivery_cols: Sequence[str], merged_receipts: DataFrame | None
) -> NewDeliveries | None:
    """Return the deliveries not yet in ``merged_receipts``, or ``None`` if there are none.

    ``delivery_cols`` identify the load or download a row belongs to. A receipt holds a delivery's
    row count and an order-independent checksum. Each delivery in ``input_df`` must be complete.
    Raises ``ChangedDeliveryError`` if a previously merged delivery does not match its receipt.
    """
    incoming_receipts = _receipts(input_df, delivery_cols)
    known_receipts = (
        incoming_receipts.limit(0) if merged_receipts is None else merged_receipts
    ).toDF("delivery", "known")
    joined_df = materialize(incoming_receipts.join(known_receipts, "delivery", "left"))
    is_new = isnull("known")
    is_changed = col("known") != col("content")
    leading_key = when(is_new, col("delivery")[delivery_cols[0]])
    n_incoming, n_new, n_changed, min_key, max_key = joined_df.agg(
        count("*"),
        count_if(is_new),
        count_if(is_changed),
        F.min(leading_key),
        F.max(leading_key),
    ).first()
    if n_changed:
        examples = "; ".join(
            f"{row.delivery.asDict()} has {row.content.n_rows} rows and had {row.known.n_rows}"
            for row in joined_df.filter(is_changed)
            .orderBy("delivery")
            .take(_MAX_DELIVERIES_IN_ERROR)
        )
        raise ChangedDeliveryError(
            f"{n_changed} merged deliveries have changed: {examples}"
        )
    if not n_new:
        return None

    receipts = joined_df.filter(is_new).drop("known")
    if n_new < n_incoming:
        # Unlike the join, a range filter is pushed down, so the scan skips old deliveries.
        in_range = col(delivery_cols[0]).between(min_key, max_key) | isnull(
            delivery_cols[0]
        )
        new_keys = with_join_hint(receipts.select("delivery"), n_new)
        input_df = input_df.filter(in_range).join(
            new_keys, struct(*delivery_cols) == new_keys.delivery, "left_semi"
        )
    return NewDeliveries(input_df, receipts)


def _receipts(input_df: DataFrame, delivery_cols: Sequence[str]) -> DataFrame:
    columns = sorted(input_df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns))
    # Duplicate rows cancel out under XOR, so also sum the hashes, truncated to avoid overflow.
    checksum = xxhash64(bit_xor(row_hash), F.sum(shiftright(row_hash, 40)))
    content = struct(count("*").alias("n_rows"), checksum.alias("checksum"))
    totals = input_df.groupBy(*delivery_cols).agg(content.alias("content"))
    return totals.select(struct(*delivery_cols).alias("delivery"), "content")
