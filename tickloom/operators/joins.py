"""Join a trade-level fact table to a much smaller lookup table of per-bucket values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.workspace import materialize

# Lookup rows are a currency code and a few numbers, so this is at most a few hundred megabytes.
MAX_BROADCAST_ROWS = 3_000_000


def with_join_hint(lookup_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a lookup table, or a shuffle hash hint if ``n_rows`` is too large.

    In the shuffle join, adaptive query execution splits skewed partitions across tasks.
    """
    return (
        broadcast(lookup_df)
        if n_rows <= MAX_BROADCAST_ROWS
        else lookup_df.hint("shuffle_hash")
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to an aggregate, broadcasting the aggregate if it is small enough.

    Spark only knows the size of an aggregate after it has started shuffling the other side.
    Materializing and counting the aggregate first avoids that shuffle.
    """
    lookup_df = materialize(lookup_df)
    return fact_df.join(with_join_hint(lookup_df, lookup_df.count()), list(keys), how)
