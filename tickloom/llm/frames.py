"""Helpers to read corpus tables, materialize results and add columns without name collisions."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.functions.columns import compute_once
from tickloom.sources.tables import table_path
from tickloom.workspace import new_scratch_path

# Keep row groups small: a reader may decode a whole group at once, and one row can be megabytes.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, inferring its schema."""
    return spark.read.parquet(table_path(data_dir, table))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back, to compute it only once.

    The result survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"_{prefix}_{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, compute_once(struct))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))
