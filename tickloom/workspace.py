"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 32


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_split(
    df: DataFrame, is_valid: Column, kept_if_bad: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` once in the shared folder and return its valid and invalid rows.

    The Parquet output is partitioned by validity. ``kept_if_bad`` columns are null in valid rows.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(df.sparkSession, "sorted-out")
    df = df.withColumn("_good", is_valid).withColumns(
        {name: when(~col("_good"), col(name)) for name in kept_if_bad}
    )
    df.write.parquet(staging_path, partitionBy="_good")
    staged_df = spark.read.schema(df.schema).parquet(staging_path)
    return staged_df.filter("_good").drop("_good"), staged_df.filter("NOT _good").drop(
        "_good"
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool. Useful for Spark jobs that leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
