"""Compare trade statistics that have no reference SQL with brute-force implementations."""

from fractions import Fraction
from itertools import accumulate
from statistics import mean, median_low, pvariance

import numpy as np
import pytest

from tests.compare import assert_rows, run_sql
from tests.rows import epoch_to_datetime, make_df
from tickloom.operators import clipping, joins, robust
from tickloom.plans import sql, trends, venues


def query_trades(data_dir, statement):
    """Run a SQL statement against the trade CTEs and return the rows as tuples."""
    table = run_sql(f"WITH {sql.TRADES} {statement}", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def clip(prices):
    """Sigma-clip prices in exact arithmetic and return ``(n_trades, n_kept, n_rounds, price)``."""
    retained, n_rounds = [Fraction(price) for price in prices], 0
    while n_rounds < 10:
        mean_price = mean(retained)
        squared_threshold = max(9 * pvariance(retained), (mean_price / 1000) ** 2)
        inliers = [
            price
            for price in retained
            if (price - mean_price) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(retained):
            break
        retained, n_rounds = inliers, n_rounds + 1
    return len(prices), len(retained), n_rounds, float(mean(retained))


def test_clipped_consensus_price(spark, data_dir):
    hours = query_trades(
        data_dir, "SELECT currency, hour, list(price) FROM positive GROUP BY ALL"
    )
    expected = [(currency, hour, *clip(prices)) for currency, hour, prices in hours]
    assert_rows(trends.clipped_consensus_price(spark, data_dir), expected)


@pytest.mark.parametrize("max_prices_per_task", [0, 3, 1_000])
def test_clipping_edge_cases(spark, monkeypatch, max_prices_per_task):
    monkeypatch.setattr(clipping, "MAX_PRICES_PER_TASK", max_prices_per_task)
    hours = [
        [640.1],
        [640.1] * 9 + [6_401.3],
        [640.1] * 10 + [6_401.3],
        [640.1] * 50 + [640.5],
        [640.1, 640.2] * 40 + [0.01, 700.0, 6_401.0],
        [100.0] * 30 + [100.0 * 5**power for power in range(1, 14)],
    ]
    expected = [
        ("USD", epoch_to_datetime(3_600 * hour), *clip(prices))
        for hour, prices in enumerate(hours)
    ]
    assert [row[4] for row in expected] == [0, 0, 1, 0, 3, 10]
    rows = [
        ("USD", epoch_to_datetime(3_600 * hour), price)
        for hour, prices in enumerate(hours)
        for price in prices
    ]
    trades = make_df(spark, "currency string, ts timestamp, price double", rows)
    assert_rows(clipping.clipped_means(trades), expected)


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_medians_are_exact_with_low_accuracy_sketch(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = np.random.default_rng(0)
    groups = [rng.normal(size=size).tolist() for size in [*range(1, 60), 5_000, 20_001]]
    groups += [
        rng.integers(3, size=3_000).astype(float).tolist(),
        [1.0] * 500 + [2.0] * 500,
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = make_df(spark, "key int, value double", rows).repartition(7)
    medians = robust.lower_medians(df, ["key"], "value", accuracy=20)
    assert_rows(
        medians, [(key, median_low(values)) for key, values in enumerate(groups)], 0
    )


def test_smoothed_price(spark, data_dir):
    minutes = f"SELECT currency, {sql.MINUTE_LABEL}, avg(price) AS price FROM positive GROUP BY ALL"
    histories = query_trades(
        data_dir,
        "SELECT currency, list(minute_label ORDER BY minute_label), "
        f"list(price ORDER BY minute_label) FROM ({minutes}) GROUP BY currency",
    )
    expected = []
    for currency, labels, prices in histories:
        smoothed = accumulate(prices, lambda ema, price: 0.1 * price + 0.9 * ema)
        expected += [
            (currency, *row) for row in zip(labels, prices, smoothed, strict=True)
        ]
    assert_rows(trends.smoothed_price(spark, data_dir), expected)


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    days = query_trades(
        data_dir, "SELECT currency, ts::DATE, list(price) FROM positive GROUP BY ALL"
    )
    result = trends.approx_price_quantiles(spark, data_dir).collect()
    for row, (currency, day, prices) in zip(sorted(result), sorted(days), strict=True):
        n = len(prices)
        assert row[:3] == (currency, day, n)
        assert row.p01 <= row.p50 <= row.p99
        for value, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            ranks = np.flatnonzero(np.sort(prices) == value) + 1
            assert np.abs(ranks - quantile * n).min() <= n / 10_000 + 1


def test_approx_active_minutes_are_close_to_exact_count(spark, data_dir):
    query = "SELECT venue, currency, count(*), count(DISTINCT minute) FROM priced GROUP BY ALL"
    exact = query_trades(data_dir, query)
    result = venues.approx_active_minutes(spark, data_dir).collect()
    for row, (*exact_fields, n_minutes) in zip(
        sorted(result), sorted(exact), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert row.active_minutes == pytest.approx(n_minutes, rel=0.03)
