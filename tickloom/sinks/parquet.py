"""Full-table Parquet writes."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` to ``path`` in the given save mode and return the table read back from it."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)
