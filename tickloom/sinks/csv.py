"""CSV writers for downstream jobs and tools. ``mode`` is a Spark save mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, concat, concat_ws, lit, sequence

from tickloom.functions.time import Grain

_OPTIONS = {"timeZone": "UTC", "escape": '"'}
# Dynamic overwrite replaces only the partitions that receive new rows.
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


def write_result(df: DataFrame, path: str, files: int, mode: str = "append") -> None:
    """Write ``df`` to a result directory as ``files`` evenly sized CSV files with headers."""
    df.repartition(files).write.options(**_OPTIONS).csv(path, mode=mode, header=True)


def write_dataset(
    df: DataFrame, path: str, mode: str, *, per: str | None = None, header: bool = False
) -> None:
    """Write a CSV dataset, optionally partitioned by the column ``per``."""
    writer = df.write.options(**_OPTIONS)
    if per:
        writer = writer.partitionBy(per).options(**_DYNAMIC_OVERWRITE_OPTIONS)
    writer.csv(path, mode=mode, header=header)


def write_upsampled_quotes(
    quotes: DataFrame, source_grain: Grain, target_grain: Grain, path: str, mode: str
) -> None:
    """Upsample quotes and write headerless ``epoch_s,ratio`` lines, partitioned by pair.

    Each quote is repeated at every ``target_grain`` step within a single multiline row. The writer
    sorts rows by pair, so this is several times faster than exploding them first.
    """
    start = col("epoch_s")
    timestamps = sequence(
        start, start + source_grain.seconds - 1, lit(target_grain.seconds)
    ).cast("array<string>")
    line_suffix = concat_ws("", lit(","), "ratio")
    joined_lines = call_function(
        "array_join", timestamps, concat(line_suffix, lit("\n"))
    )
    text_df = quotes.select("pair", concat(joined_lines, line_suffix))
    text_df.write.partitionBy("pair").options(**_DYNAMIC_OVERWRITE_OPTIONS).mode(
        mode
    ).text(path)


def write_sorted(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    mode: str,
    per: str | None = None,
) -> None:
    """Write CSV files with headers, globally sorted by ``sort_cols`` in file name order.

    If ``per`` is given, partition the output by that column and sort within each partition.
    """
    partition_cols = [per] if per else []
    writer = (
        df.orderBy(*partition_cols, *sort_cols)
        .write.options(**_OPTIONS)
        .partitionBy(*partition_cols)
    )
    writer.csv(path, mode=mode, header=True)
