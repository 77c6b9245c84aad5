"""Test JSON feed ingestion. All messages, including the malformed ones, are synthetic."""

import json

from pyspark.sql.functions import col, count_distinct

from tests.compare import assert_rows, assert_same_table
from tests.rows import epoch_to_datetime, make_df, write_lines
from tickloom.cli import main
from tickloom.sources.feed import messages_from_kafka

TRADE = {
    "kind": "trade",
    "currency": "USD",
    "ts": "1970-01-01T00:00:01.000002",
    "price": 7.5,
}
MALFORMED_MESSAGES = [
    "",
    "null",
    "<html>",
    '{"kind": "tra',
    json.dumps([TRADE]),
    json.dumps(TRADE) * 2,
    json.dumps(TRADE) + "]<html>",
    json.dumps(TRADE | {"price": "cheap"}),
]


def test_malformed_lines_are_landed_as_errors(spark, tmp_path):
    extra_fields = {
        "msg_id": 5,
        "received_at": "1970-01-01T01:00:02+01:00",
        "channel_id": 3,
        "side": "buy",
    }
    write_lines(
        tmp_path / "feed" / "0.jsonl",
        [json.dumps(TRADE | extra_fields), *MALFORMED_MESSAGES],
    )
    feed_dir, job_dir, output_dir = (
        str(tmp_path / name) for name in ("feed", "job", "copy")
    )
    main(
        ["stream-feed", "landing", feed_dir, job_dir, "--json", "--output", output_dir],
        spark,
    )

    landed_df = spark.read.parquet(output_dir)
    trades = landed_df.filter("kind = 'trade'").drop(
        "seq_no", "amount", "received_date"
    )
    assert_rows(
        trades,
        [
            (
                5,
                epoch_to_datetime(2),
                3,
                "trade",
                "USD",
                epoch_to_datetime(1.000002),
                7.5,
                None,
            )
        ],
    )
    errors = landed_df.filter("kind = 'error' AND received_at IS NOT NULL")
    assert_rows(
        errors.select("price", "detail"), [(None, line) for line in MALFORMED_MESSAGES]
    )
    assert landed_df.select("msg_id").dropna().distinct().count() == 1 + len(
        MALFORMED_MESSAGES
    )


def test_archive_maps_exchange_fields_and_preserves_raw_text(spark, tmp_path):
    match_json = '{"type":"match","sequence":50,"order":{"size":"5.2"},"price":"400.23","side":"buy"}'
    lines = [
        '{"type":"heartbeat"}',
        match_json,
        '{"type":"heartbeat"}',
        match_json[:-1],
    ]
    write_lines(tmp_path / "feed" / "0.jsonl", lines)
    field_args = (
        "--field kind=type --field seq_no=sequence --field amount=order.size".split()
    )

    def run_archive(name):
        job_dir = str(tmp_path / name)
        output_dir = str(tmp_path / f"{name} copy")
        main(
            [
                "stream-archive",
                str(tmp_path / "feed"),
                job_dir,
                *field_args,
                "--output",
                output_dir,
            ],
            spark,
        )
        return spark.read.parquet(output_dir)

    initial_df = run_archive("first")
    replayed_df = run_archive("replayed")
    heartbeat_row = (lines[0], True, "heartbeat", None, None, None)
    truncated_row = (lines[3], False, None, None, None, None)
    assert_rows(
        initial_df.select("raw_text", "readable", "kind", "seq_no", "price", "amount"),
        [
            heartbeat_row,
            heartbeat_row,
            (match_json, True, "match", 50, 400.23, 5.2),
            truncated_row,
        ],
    )
    assert_rows(
        initial_df.agg(count_distinct("landing_id"), count_distinct("msg_id")), [(4, 4)]
    )
    assert_same_table(replayed_df.toArrow(), initial_df.toArrow())


def test_derives_msg_id_and_received_at_from_kafka_metadata(spark):
    rows = [
        (0, 1, epoch_to_datetime(10), json.dumps(TRADE)),
        (2, 1, epoch_to_datetime(11), "{"),
        (2, 2, epoch_to_datetime(12), None),
    ]
    records = make_df(
        spark, "partition int, offset bigint, timestamp timestamp, value string", rows
    )
    messages = messages_from_kafka(
        records.withColumn("value", col("value").cast("binary"))
    )
    assert_rows(
        messages.select("msg_id", "received_at", "channel_id", "kind", "detail"),
        [
            (2**16, epoch_to_datetime(10), 0, "trade", None),
            (2**16 + 2, epoch_to_datetime(11), 0, "error", "{"),
            (2**17 + 2, epoch_to_datetime(12), 0, "error", None),
        ],
    )
