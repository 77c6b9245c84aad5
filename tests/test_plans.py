"""Test that physical plans retain the optimizations the queries need to scale."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import assert_matches_sql
from tickloom.functions.time import DAY, HOUR
from tickloom.operators import joins, quote_choices, trades
from tickloom.operators.market import hour_market, recent_hour_market
from tickloom.operators.rates import held_minute_quotes
from tickloom.plans import market
from tickloom.plans.catalog import QUERIES, sql_for
from tickloom.sources.datasets import Datasets
from tickloom.sources.tables import load
from tickloom.sources.warehouse import Warehouse

# Queries that scan the trades table once, mapped to the columns they read.
SINGLE_SCAN_COLUMNS = {
    "minute_market_table": "currency,ts,price",
    "bucket_count_sum": "currency,ts,price",
    "minute_blended_price": "currency,ts,price",
    "blended_price_fallback_rates": "currency,ts,price",
    "legs_from_hourly_rates": "currency,ts,price",
    "price_rollup": "currency,ts,price",
    "moving_average_price": "currency,ts,price",
    "minute_vwap": "currency,ts,price,amount",
    "late_load_revisions": "currency,ts,price,loaded_on",
    "venue_price_influence": "venue,currency,ts,price",
    "venue_outages": "venue,ts",
    "daily_volatility": "trade_id,venue,currency,ts,price",
}


@pytest.fixture
def plan_of(capsys, sql_settings):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.splitlines()

    return explain


@pytest.mark.parametrize(("name", "columns"), SINGLE_SCAN_COLUMNS.items())
def test_trades_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    (scan_index,) = (
        index for index, node in enumerate(plan) if "trades.parquet" in node
    )
    assert (
        re.sub(r"#\d+L?", "", re.search(r"parquet \[(.*?)\]", plan[scan_index])[1])
        == columns
    )
    assert "IsNotNull(ts)" in plan[scan_index]
    first_shuffle_index = max(
        index for index in range(scan_index) if "Exchange" in plan[index]
    )
    assert "partial_" in plan[first_shuffle_index + 1]
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition", "".join(plan)
    )


def test_file_suffix_filter_is_pushed_down_to_landed_lines_scan(
    spark, odd_dir, plan_of
):
    lines_df, *_ = Datasets.landed(odd_dir).read(spark)
    assert "StringEndsWith(file_name,USD.csv.gz)" in "".join(plan_of(lines_df))


def test_recent_hours_filter_is_pushed_down_to_rate_and_series_scans(
    spark, odd_dir, plan_of
):
    df = recent_hour_market(*Warehouse.landed(odd_dir).read(spark))
    scans = [node for node in plan_of(df) if "FileScan" in node]
    assert scans and all(
        "GreaterThanOrEqual(" in scan and "LessThan" in scan for scan in scans
    )


def test_lookup_is_broadcast_only_within_row_threshold(spark, plan_of, monkeypatch):
    fact_df = spark.range(1_000)
    lookup_df = spark.range(10).withColumn("rate", lit(1.0))
    assert "BroadcastHashJoin" in "".join(
        plan_of(joins.lookup_join(fact_df, lookup_df, ["id"]))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    assert "Broadcast" not in "".join(
        plan_of(joins.lookup_join(fact_df, lookup_df, ["id"]))
    )


def test_price_per_quote_splits_skewed_hour_across_partitions(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(quote_choices, "RESULT_ROWS_PER_TASK", 100)
    quotes = spark.range(400, numPartitions=1).select(
        when(col("id") < 2, "EURUSD").otherwise("JPYUSD").alias("pair"),
        lit(1519855200).alias("epoch_s"),
        col("id").cast("double").alias("ratio"),
    )
    non_usd_df = load(spark, odd_dir, "trades").filter(
        "currency IN ('EUR', 'JPY') AND price = 640"
    )
    totals = trades.bucket_totals(non_usd_df, HOUR).filter(
        col("hour") == 1519855200 // 3_600
    )
    counts_df = (
        quote_choices.price_per_quote(totals, quotes)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 2 * 398
    assert max(partition_sizes) <= 100


def test_hour_market_matches_sql_without_broadcast_joins(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(quote_choices, "RESULT_ROWS_PER_TASK", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result = market.hourly_market_job(spark, odd_dir)
    assert_matches_sql(result, market.HOURLY_MARKET_JOB_SQL, odd_dir)


@pytest.mark.parametrize("limit", [1, 200])
def test_latest_trades_matches_sql_with_per_second_counts(
    spark, odd_dir, monkeypatch, limit
):
    monkeypatch.setattr(trades, "MANY_CANDIDATES", 0)
    result = trades.latest_trades(load(spark, odd_dir, "trades"), limit)
    latest_sql = f"({sql_for('newest_trades')}) WHERE row_no <= {limit}"
    assert_matches_sql(
        result, f"SELECT {', '.join(result.columns)} FROM {latest_sql}", odd_dir
    )


def test_daily_rates_are_upsampled_to_minutes_in_parallel(spark):
    quotes = spark.range(500).selectExpr(
        "'EURUSD' AS pair", "id * 86400 AS epoch_s", "1d AS ratio"
    )
    row_counts = (
        held_minute_quotes(quotes, DAY).groupBy(spark_partition_id()).count().collect()
    )
    assert len(row_counts) > spark.sparkContext.defaultParallelism / 2


def test_date_range_is_pushed_down_to_all_scans_and_filters_result(
    spark, odd_dir, plan_of
):
    day = date(2018, 2, 28)
    warehouse = replace(Warehouse.landed(odd_dir), first_date=day, last_date=day)
    df = hour_market(*warehouse.read(spark))
    scans = [node for node in plan_of(df) if "FileScan" in node]
    assert len(scans) == 4
    assert all("GreaterThanOrEqual(" in scan and "LessThan(" in scan for scan in scans)
    expected_sql = (
        f"FROM ({sql_for('hourly_market_history')}) WHERE hour_start::DATE = '{day}'"
    )
    assert not df.isEmpty()
    assert_matches_sql(df, expected_sql, odd_dir)
