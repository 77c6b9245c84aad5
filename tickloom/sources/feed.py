"""File and Kafka readers for the live JSON feed.

Both readers return ``feed_messages`` rows with three extra columns: ``landing_id`` (the message's
position in the feed), ``raw_text`` (the original payload) and ``readable`` (whether it parsed).
No data is dropped, and malformed input cannot fail the stream.

A *field mapping* maps column names to JSON field paths, e.g. ``{"kind": "type",
"amount": "order.size"}``. Unmapped columns are read from the field of the same name.
Numbers may be quoted. A payload is readable only if it is a single JSON object whose mapped fields
all match their column types; otherwise it becomes an ``error`` message containing the raw text.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.functions.columns import compute_once
from tickloom.functions.json import is_single_json_value
from tickloom.sources.tables import SCHEMAS

# Used when a message does not specify a channel.
DEFAULT_CHANNEL = 0

_KAFKA_PARTITION_BITS = 16
_PARSER_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": "_malformed"}


def stream_json_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a directory of JSON Lines files, with one message per line.

    Identical lines can only be distinguished by line number, so each file is read whole: configure
    the recorder to rotate files at about 100 MB or less. ``msg_id`` defaults to a hash of the file
    path plus the line index, and ``received_at`` to the file's modification time.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    content = regexp_replace("value", r"\A\ufeff|\r?\n\z", "")
    lines = (
        reader.text(path, wholetext=True)
        .filter(col("value") != "")
        .select(
            "_metadata.file_path",
            "_metadata.file_modification_time",
            posexplode(split(content, r"\r?\n")).alias("index", "raw_text"),
        )
    )
    records = lines.select(
        concat_ws(":", "file_path", col("index") + 1).alias("landing_id"),
        "raw_text",
        (shiftright(xxhash64("file_path"), 1) + col("index")).alias("msg_id"),
        col("file_modification_time").alias("received_at"),
    )
    return _parse_messages(records, fields or {})


def messages_from_kafka(
    records: DataFrame, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse messages from a streaming or batch Kafka source DataFrame for a single topic.

    ``msg_id`` defaults to the record's offset and partition, and ``received_at`` to its timestamp.
    """
    records = records.select(
        concat_ws(":", "partition", "offset").alias("landing_id"),
        col("value").cast("string").alias("raw_text"),
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
    )
    return _parse_messages(records, fields or {})


def _parse_messages(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    types = {
        field.name: field.dataType
        for field in StructType.fromDDL(SCHEMAS["feed_messages"])
    }
    if unknown := fields.keys() - types.keys():
        raise ValueError(
            f"cannot map {', '.join(unknown)}; the columns are {', '.join(types)}"
        )
    paths = {name: tuple(fields.get(name, name).split(".")) for name in types}
    schema = _build_nested_schema({paths[name]: dtype for name, dtype in types.items()})
    parsed = from_json("raw_text", schema.add("_malformed", "string"), _PARSER_OPTIONS)
    raw_values = {
        name: reduce(operator.getitem, paths[name], col("parsed")) for name in types
    }
    values = {name: raw_values[name].try_cast(dtype) for name, dtype in types.items()}

    is_well_formed = is_single_json_value(col("raw_text")) & isnull("parsed._malformed")
    type_checks = (isnull(raw_values[name]) | isnotnull(values[name]) for name in types)
    readable = col("readable")
    defaults = {
        "msg_id": col("msg_id"),
        "received_at": col("received_at"),
        "channel_id": lit(DEFAULT_CHANNEL),
        "kind": when(~readable, "error"),
        "detail": when(~readable, col("raw_text")),
    }
    columns = (
        coalesce(when(readable, value), defaults.get(name, lit(None))).alias(name)
        for name, value in values.items()
    )
    return (
        records.withColumn("parsed", compute_once(parsed))
        .withColumn("readable", reduce(operator.and_, type_checks, is_well_formed))
        .select(*columns, "landing_id", "raw_text", "readable")
    )


def _build_nested_schema(types: Mapping[tuple[str, ...], DataType]) -> DataType:
    """Build a schema from field paths. Non-timestamp leaves are strings to allow quoted numbers."""
    if () in types:
        return types[()] if types[()] == TimestampType() else StringType()
    return StructType(
        [
            StructField(
                name,
                _build_nested_schema(
                    {p[1:]: dtype for p, dtype in types.items() if p[0] == name}
                ),
            )
            for name in dict.fromkeys(path[0] for path in types)
        ]
    )
