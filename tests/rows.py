"""Helpers for building tables and raw files from inline test rows and reading output files."""

import gzip
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def epoch_to_datetime(epoch_s: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_s)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a landed table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, gzipped if the suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_part_files(dataset_dir: Path) -> list[list[str]]:
    """Return the lines of each Spark part file, ordered by file name."""
    contents = (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in sorted(dataset_dir.glob("part-*"))
    )
    return [content.decode().splitlines() for content in contents]


def read_dataset_lines(dataset_dir: Path, header: str | None = None) -> list[str]:
    """Return all lines of a dataset, validating and dropping each file's ``header`` if given."""
    files = read_part_files(dataset_dir)
    if header:
        assert {lines[0] for lines in files} == {header}
    return [line for lines in files for line in lines[1 if header else 0 :]]


def count_rows_written(root_dir: Path) -> int:
    """Count the rows written to the stored tables under ``root_dir``, across all versions."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in root_dir.glob("**/rows/**/*.parquet")
    )
