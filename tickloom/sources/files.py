"""Helpers shared by the raw file readers."""

import csv
import operator
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.currencies import CURRENCIES
from tickloom.sources.tables import create_literal_df

# Trade file names end with a currency code followed by this suffix.
FILE_SUFFIX = ".csv.gz"

# Prevent Spark from splitting a file or packing several files into one task.
_ONE_FILE_PER_TASK = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 40),
)
# The low bits of monotonically_increasing_id() hold the row number within the partition.
_ROW_NUMBER_MASK = (1 << 33) - 1


def is_trade_file(file_name: Column, currencies: Sequence[str] = CURRENCIES) -> Column:
    """Check whether a name has a trade file suffix. Supports Parquet predicate pushdown."""
    return reduce(
        operator.or_, (file_name.endswith(code + FILE_SUFFIX) for code in currencies)
    )


def source_file_name() -> Column:
    """Return the name of the file a row was read from.

    Spark writes a dataset as a directory of ``part-`` files. For these, use the directory name, or
    the partition value if it has the form ``<column>=<value>``. Trade files always keep their own
    name, even if it starts with ``part-``.
    """
    file_name = col("_metadata.file_name")
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    is_part_file = file_name.startswith("part-") & ~is_trade_file(file_name)
    name = when(is_part_file, substring_index(parent_dir, "=", -1)).otherwise(file_name)
    decoded_name = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded_name).otherwise(name)


def extract_currency_pair(file_name: Column) -> Column:
    """Extract the currency pair prefix from names like ``JPYUSD.csv`` or ``EURUSD-2018-04.json``."""
    return regexp_extract(file_name, r"\A([A-Za-z]*)", 1)


def read_numbered_lines(
    spark: SparkSession, location: str, file_filter: Column | None = None
) -> DataFrame:
    """Read text files as ``(file_path, file_name, line_no, line_text)``, with one task per file.

    A row's position in its task is then its 1-based ``line_no``, regardless of cluster size. Input
    splits depend on the config of the session that created the scan, so a separate session is used.
    ``file_filter`` optionally selects files by their ``_metadata``.
    """
    scan_session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_conf | _ONE_FILE_PER_TASK).items():
        scan_session.conf.set(key, value)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = scan_session.read.text(location)
    lines = (text_df if file_filter is None else text_df.filter(file_filter)).select(
        "_metadata.file_path",
        source_file_name(),
        monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) + 1,
        "value",
    )
    schema = "file_path string, file_name string, line_no bigint, line_text string"
    return create_literal_df(spark, [], schema).union(lines)


def read_csv_by_header(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings, plus ``file_name``, from CSV files with headers.

    Spark matches columns by position, so files are grouped by header and each group is read with
    its own schema. Empty files are skipped; a missing column raises ``ValueError``.
    """
    paths_by_header = _group_files_by_header(spark, location)
    if not paths_by_header:
        raise FileNotFoundError(f"no CSV file with a header at {location}")
    dfs = []
    for header, paths in paths_by_header.items():
        if missing := [name for name in columns if name not in header]:
            raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
        name_counts = Counter(name.lower() for name in header)
        names = (
            f"_{i}" if name_counts[name.lower()] > 1 else name
            for i, name in enumerate(header)
        )
        schema = StructType([StructField(name, StringType()) for name in names])
        df = spark.read.csv(paths, schema, header=True, escape='"')
        dfs.append(df.select(*columns, source_file_name().alias("file_name")))
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(
    spark: SparkSession, location: str
) -> dict[tuple[str, ...], list[str]]:
    """Group paths by header in one job. Only the RDD API lets a task stop after its first line."""
    lines = read_numbered_lines(spark, location).filter(trim("line_text") != "")
    first_lines = lines.rdd.mapPartitions(lambda partition: islice(partition, 1))
    paths_by_header = defaultdict(list)
    for uri, *_, line in sorted(first_lines.collect()):
        path = re.sub(r"([][{}*?\\])", r"\\\1", unquote(uri))
        paths_by_header[tuple(next(csv.reader([line])))].append(path)
    return paths_by_header


def bytes_per_core(spark: SparkSession, location: str) -> int:
    """Return the total file size at ``location`` divided by the core count. Reads only metadata."""
    files = spark.read.format("binaryFile").load(location)
    return (
        files.agg(F.sum("length")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan has too few partitions to keep them busy.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
