"""Test column expressions on hand-picked edge cases. The malformed inputs are synthetic."""

from math import inf, nan

from pyspark.sql.functions import array_size, col, lit, parse_json

from tests.rows import make_df
from tickloom.functions import json, numbers, time


def evaluate(spark, expression, data_type, inputs):
    """Apply ``expression`` to a ``data_type`` column of ``inputs`` and collect the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_maps(spark, expression, data_type, expected):
    assert (
        dict(
            zip(expected, evaluate(spark, expression, data_type, expected), strict=True)
        )
        == expected
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, nan, inf, -inf, None]
    expected = [True, True, False, False, False, None]
    assert evaluate(spark, numbers.is_finite, "double", values) == expected


def test_validates_decimal_strings(spark):
    valid = ["1", "-1.", "+.5", " 5.58e-02 ", "1E3", "3.4e38", "1e-99", "0" * 500]
    invalid = [None, "", " ", ".", "NaN", "Infinity", "1.5f", "0x1p3", "3.5e38"]
    invalid += ["1 2", "1\n", "\t1", "١"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, numbers.is_decimal_number, "string", expected)


def test_floor_div_is_exact_for_all_longs(spark):
    values = [0, 59, 60, -1, -60, -61, 2**63 - 1, -(2**63)]
    expected = {value: value // 60 for value in values}
    assert_maps(spark, lambda value: numbers.floor_div(value, 60), "bigint", expected)


def test_time_labels_use_utc_across_dst_transition(spark):
    labels = {
        0: "1970-01-01 00:00",
        -1: "1969-12-31 23:59",
        25_345_590: "2018-03-11 02:30",
    }
    assert_maps(spark, time.minute_label, "bigint", labels)
    epoch_s_by_label = {label: 60 * minute for minute, label in labels.items()}
    assert_maps(spark, time.parse_minute_label, "string", epoch_s_by_label)
    assert_maps(spark, time.hour_label, "bigint", {422_426: "2018-03-11 02"})
    assert_maps(
        spark, time.month_label, "bigint", {17_590: "2018-02", 17_591: "2018-03"}
    )


def test_invalid_minute_labels_parse_to_null(spark):
    texts = [None, "Time", "2018-02-29 00:00", "2018-01-01 24:00"]
    texts += ["2018-01-01 00:00 ", "2018-1-1 0:0"]
    assert_maps(spark, time.parse_minute_label, "string", dict.fromkeys(texts))


def test_parses_iso_timestamps_to_epoch_millis(spark):
    midnight_ms = 1_519_257_600_000
    expected = {
        "2018-02-22 00:00:00": midnight_ms,
        "2018-02-22T00:00:00.25Z": midnight_ms + 250,
        "2018-02-22T09:00:00.0019+09:00": midnight_ms + 1,
        "2018-02-21T20:30:00-03:30": midnight_ms,
        "2018-02-30T00:00:00": None,
        "2018-02-22T00:00:00z": None,
        "2018-02-22T00:00:00+09": None,
        "2018-02-22": None,
    }
    assert_maps(spark, time.parse_iso_millis, "string", expected)


def test_formats_seconds_without_trailing_zeros(spark):
    expected = {0: "0", 5: "0.005", 10_000: "10", 1_519_257_600_250: "1519257600.25"}
    assert_maps(spark, time.seconds_text, "bigint", expected)


def test_get_array_field_requires_single_well_formed_object(spark):
    malformed_bodies = [None, "", '{"a": [1]', '{"a": [1]} x', "{'a': []}"]
    malformed_bodies += [
        '{},{"a": [1]}',
        '[{"a": [1]}]',
        '{"a": [1]}]<html>',
        '{"a": [1]},{}]',
    ]
    bodies_without_array = [
        '{"A": [1]}',
        '{"a": null}',
        '{"a": "[1]"}',
        '{"b": {"a": [1]}}',
    ]
    expected = {'{"a": []}': 0, ' {"b": 1,\n"a": [1, null, {}]}\n': 3}
    expected['{"note": 1, "note": 2, "a": [{"b": 1, "b": 2}]}'] = 1
    assert_maps(
        spark,
        lambda body: array_size(json.get_array_field(body, lit("a"))),
        "string",
        expected | dict.fromkeys(malformed_bodies + bodies_without_array),
    )


def test_json_values_are_not_coerced(spark):
    def make_first_element_extractor(value_at):
        return lambda text: value_at(parse_json(text), "$[0]")

    null_cases = dict.fromkeys(['["7"]', "[true]", "[null]", "[[7]]", "[]", "7"])
    integer_cases = {"[7]": 7, "[9007199254740993]": 2**53 + 1, "[7.5]": None}
    assert_maps(
        spark,
        make_first_element_extractor(json.integer_at),
        "string",
        integer_cases | null_cases,
    )
    double_cases = {"[7]": 7.0, "[0.1]": 0.1, "[9.3e-05]": 9.3e-05}
    assert_maps(
        spark,
        make_first_element_extractor(json.number_at),
        "string",
        double_cases | null_cases,
    )
