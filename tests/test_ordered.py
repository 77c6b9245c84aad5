"""Compare blockwise operators with Python loops, using small blocks to exercise boundaries."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.compare import assert_rows
from tests.rows import make_df
from tickloom.operators import ordered

SCHEMA = "key string, position bigint, value double"
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def ordered_rows_strategy(value_strategy):
    """Return a strategy that generates sorted rows with unique positions per key."""
    row_keys = st.tuples(st.sampled_from("ab"), st.integers(-40, 40))
    mappings = st.dictionaries(row_keys, value_strategy, min_size=15, max_size=60)
    return mappings.map(
        lambda values: [(*row_key, values[row_key]) for row_key in sorted(values)]
    )


@few_examples
@given(
    ordered_rows_strategy(st.none() | st.floats(1, 9)),
    st.integers(1, 12),
    st.booleans(),
)
def test_forward_fill(spark, rows, block_size, strictly_before):
    expected, last_values = [], {}
    for key, position, value in rows:
        previous = last_values.get(key)
        last_values[key] = previous if value is None else value
        expected.append(
            (key, position, value, previous if strictly_before else last_values[key])
        )
    df = make_df(spark, SCHEMA, reversed(rows))
    result = ordered.forward_fill(
        df, ["key"], "position", ["value"], block_size, strictly_before=strictly_before
    )
    assert_rows(result, expected)


@few_examples
@given(ordered_rows_strategy(st.floats(1, 9) | st.just(1e30)), st.integers(1, 12))
def test_rolling_sums_preserve_precision_after_large_value(spark, rows, width):
    def window_sum(key, end):
        return sum(
            value
            for k, position, value in rows
            if k == key and 0 <= end - position < width
        )

    expected = [
        (key, position + offset, offset > 0, window_sum(key, position + offset))
        for key, position, _ in rows
        for offset in (0, width)
    ]
    df = make_df(spark, SCHEMA, rows)
    result = ordered.rolling_sums(df, ["key"], "position", width, {"total": "value"})
    assert_rows(result.select("key", "position", "leaving", "total"), expected)


@pytest.mark.parametrize("weight", [0.001, 0.1, 0.999999])
def test_exponential_smoothing_carries_state_across_blocks(spark, weight):
    positions = [*range(-1_500, 1_500), 50_000, 900_000, 900_001]
    rows = [("a", position, 100.0 + position % 37) for position in positions]
    values = [value for *_, value in rows]
    levels = accumulate(values, lambda level, x: weight * x + (1 - weight) * level)
    expected = [(*row, level) for row, level in zip(rows, levels, strict=True)]
    df = make_df(spark, SCHEMA, [*rows, ("b", 3, 7.0)])
    result = ordered.smooth_exponentially(df, ["key"], "position", "value", weight)
    assert_rows(result, [*expected, ("b", 3, 7.0, 7.0)], tolerance=1e-12)


def test_exponential_smoothing_rejects_out_of_range_weight(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ordered.smooth_exponentially(
            make_df(spark, SCHEMA, []), ["key"], "position", "value", 1.0
        )


def test_rows_are_numbered_across_partitions(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [("a" if n % 3 else str(n), (n * 37) % 1_000, 0.0) for n in range(1_000)]
    expected = [
        (row_no, *row, 1_000) for row_no, row in enumerate(sorted(rows), start=1)
    ]
    result = ordered.number_rows(make_df(spark, SCHEMA, rows), ["key", "position"])
    assert result.rdd.getNumPartitions() > 1
    assert_rows(result, expected)


@pytest.mark.parametrize("group_size", [0, 900, 10**9])
def test_top_n_per_key_is_independent_of_bucket_count(spark, group_size):
    rows = [("a", n % 300, 0.0) for n in range(900)] + [("b", 1, 0.0)]
    df = make_df(spark, SCHEMA, rows)
    result = ordered.top_n_per_key(df, ["key"], [desc("position")], 4, group_size)
    expected_a = [
        ("a", pos, 0.0, rank) for rank, pos in enumerate([299, 299, 299, 298], 1)
    ]
    assert_rows(result, [*expected_a, ("b", 1, 0.0, 1)])
