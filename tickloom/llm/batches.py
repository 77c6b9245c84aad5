"""Helpers for applying NumPy functions to a text column in size-bounded slices."""

import itertools
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickloom.llm.frames import text_or_empty

T = TypeVar("T")

# Intermediate arrays are about 20x the size of the text; this keeps them close to CPU cache size.
SLICE_BYTES = 1 << 19
# Spark's default Arrow batch limit is 64 MB, and the JVM and worker each hold several copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(sizes) - sizes
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    for start, end in itertools.pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` and return a getter for the current Python worker's copy.

    The value is deserialized once per worker, so any model it contains is not shipped with every
    task, and any cache it contains is reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    return get_value


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF returning ``return_type``.

    ``func`` receives valid, non-null UTF-8: nulls become empty strings and invalid byte sequences
    become U+FFFD. Each worker holds one copy of ``func`` (see :func:`broadcast_per_worker`). Sets
    the session's Arrow batch size limit to ``BATCH_BYTES`` if it is not already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    get_func = broadcast_per_worker(spark, func)

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(get_func(), iter_slices(batch, slice_bytes))
            pa.default_memory_pool().release_unused()

    return map_batches(make_valid_utf8(text_or_empty(column)))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
