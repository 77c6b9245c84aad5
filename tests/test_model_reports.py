"""Test model reports and the next-hour forecast using NumPy references and synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_rows, run_sql
from tests.rows import make_df
from tickloom.models import regressors
from tickloom.models.features import FEATURES, build_examples, split
from tickloom.models.forecast import forecast_next_hour
from tickloom.models.linear import fit_linear
from tickloom.plans import models, sql
from tickloom.sources.tables import load

EXAMPLE_SCHEMA = (
    "row_id bigint, epoch_s bigint, dominance double, cap double, price double"
)


def test_yearly_errors_match_per_model_predictions(spark, data_dir):
    expected = []
    for name in regressors.REGRESSORS:
        pdf = (
            getattr(models, f"{name}_price_predictions")(spark, data_dir)
            .toArrow()
            .to_pandas()
        )
        for year, year_pdf in pdf.groupby(pdf.ts.dt.tz_convert("UTC").dt.year):
            error = year_pdf.predicted - year_pdf.price
            means = year_pdf.price.mean(), year_pdf.predicted.mean()
            metrics = (error**2).mean() ** 0.5, error.abs().mean()
            expected.append((name, year, len(year_pdf), *means, *metrics))
    assert_rows(models.model_errors_by_year(spark, data_dir), expected, tolerance=1e-6)


@pytest.mark.parametrize("rows_per_group", [50, 10_000])
def test_only_predictive_feature_has_nonzero_importance(
    spark, monkeypatch, rows_per_group
):
    monkeypatch.setattr(regressors, "ROWS_PER_SWAP_GROUP", rows_per_group)
    dominance, cap = np.random.default_rng(0).uniform(1, 9, (2, 3_000))
    rows = zip(
        range(3_000), range(0, 180_000, 60), dominance, cap, 2 * cap, strict=True
    )
    df = make_df(spark, EXAMPLE_SCHEMA, rows)
    report = regressors.feature_importance({"linear": fit_linear(df)}, df).collect()
    assert max(row.rmse for row in report) < 1e-9
    # The RMS difference between two independent draws is sqrt(2) standard deviations.
    expected = {"epoch_s": 0, "dominance": 0, "cap": 2**0.5 * (2 * cap).std()}
    shuffled_rmse = {row.feature: row.shuffled_rmse for row in report}
    assert shuffled_rmse == pytest.approx(expected, rel=0.05, abs=1e-9)


def test_feature_importance_matches_numpy_permutation_reference(spark, sample_dir):
    train_df, test_df = split(build_examples(load(spark, sample_dir, "model_rows")))
    # Replicate the rows 20 times to estimate the mean permutation error; the report permutes once.
    copies = pd.concat([test_df.toPandas()] * 20)
    rng = np.random.default_rng(0)
    variants = [copies.assign(feature="none")] + [
        copies.assign(feature=name, **{name: rng.permutation(copies[name])})
        for name in FEATURES
    ]
    df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(variants), preserve_index=False)
    )
    expected = []
    for model_name, model in regressors.fit_all(train_df).items():
        scored = model.predict(df).toArrow().to_pandas()
        rmse = ((scored.predicted - scored.price) ** 2).groupby(
            scored.feature
        ).mean() ** 0.5
        expected += [(model_name, name, rmse["none"], rmse[name]) for name in FEATURES]
    report = models.model_feature_importance(spark, sample_dir)
    assert_rows(
        report.drop("shuffled_rmse"), [row[:-1] for row in expected], tolerance=1e-6
    )
    assert_rows(report, expected, tolerance=0.05)


def test_forecast_matches_least_squares_on_lagged_returns(spark, data_dir):
    query = (
        f"WITH {sql.TRADES}, {sql.RATED_TRADES} SELECT hour, avg(price * rate) AS price "
        "FROM rated WHERE price > 0 AND rate > 0 GROUP BY hour"
    )
    price = run_sql(query, data_dir).to_pandas().set_index("hour").price
    price = price.sort_index().asfreq("h")
    returns = pd.concat(
        [np.log(price).diff().shift(lag) for lag in range(4)], axis=1
    ).dropna()
    is_train = returns.index <= returns.index[0] + 0.8 * (
        returns.index[-1] - returns.index[0]
    )
    y = returns.to_numpy()[:, 0]
    x = np.c_[np.ones(len(returns)), returns.to_numpy()[:, 1:]]
    # With too few training hours the weights are underdetermined, so any exact fit is valid.
    is_full_rank = np.linalg.matrix_rank(x[is_train]) == x.shape[1]
    growth = np.exp(x[~is_train] @ np.linalg.lstsq(x[is_train], y[is_train])[0])
    hours = returns.index[~is_train]
    last_price = price.shift()[hours]
    expected = list(
        zip(hours, price[hours], last_price, last_price * growth, strict=True)
    )
    result = models.next_hour_forecast(spark, data_dir)
    assert expected
    assert_rows(result.drop("forecast"), [row[:-1] for row in expected])
    if is_full_rank:
        assert_rows(result, expected, tolerance=1e-6)


def test_forecast_learns_cycle_without_target_leakage(spark):
    prices = [(hour, [100.0, 110.0][hour % 2]) for hour in range(60) if hour != 20]
    prices[-1] = (59, 5_000.0)
    rows = forecast_next_hour(
        make_df(spark, "hour bigint, price double", prices)
    ).collect()
    assert len(rows) == 11
    assert [row.forecast for row in rows] == pytest.approx(
        [210 - row.last_price for row in rows]
    )
