"""Compare linear model results with a NumPy least-squares reference on the full dataset."""

import numpy as np
import pytest

from tests.compare import assert_rows, run_sql
from tests.rows import read_dataset_lines, make_df
from tickloom.jobs.prediction import run_prediction_chart
from tickloom.models.evaluation import cross_validate_linear, yearly_feature_fits
from tickloom.models.linear import fit_linear
from tickloom.plans import market, models, sql, streams
from tickloom.sources.tables import table_path

FEATURES = ["epoch_s", "dominance", "cap"]
EXAMPLE_SCHEMA = "epoch_s bigint, dominance double, cap double, price double"
TOLERANCE = 1e-7


def select(data_dir, query="SELECT * FROM examples"):
    return run_sql(f"WITH {sql.EXAMPLES} {query}", data_dir).to_pandas()


def fit_least_squares(train_pdf):
    """Fit ordinary least squares and return the intercept and slopes."""
    x = train_pdf[FEATURES].to_numpy(float)
    y = train_pdf.price.to_numpy()
    x_mean, x_std = x.mean(axis=0), x.std(axis=0)
    slopes = np.linalg.lstsq((x - x_mean) / x_std, y - y.mean())[0] / x_std
    return y.mean() - slopes @ x_mean, slopes


def with_predictions(train_pdf, pdf):
    intercept, slopes = fit_least_squares(train_pdf)
    return pdf.assign(predicted=intercept + pdf[FEATURES].to_numpy(float) @ slopes)


def predict_holdout(pdf):
    is_test = pdf.epoch_s // 300 % 5 == 0
    return with_predictions(pdf[~is_test], pdf[is_test])


def assert_columns_match(result, expected):
    assert len(expected) > 0
    assert_rows(
        result, list(expected[result.columns].itertuples(index=False)), TOLERANCE
    )


def test_coefficients(spark, data_dir):
    train_pdf = select(data_dir).query("not is_test")
    intercept, slopes = fit_least_squares(train_pdf)
    terms = zip(["intercept", *FEATURES], [intercept, *slopes], strict=True)
    expected = [(*term, len(train_pdf)) for term in terms]
    assert_rows(models.linear_price_coefficients(spark, data_dir), expected, TOLERANCE)


def test_predictions(spark, data_dir):
    expected = predict_holdout(select(data_dir))
    assert_columns_match(models.linear_price_predictions(spark, data_dir), expected)


def test_prediction_series_tail_returns_last_fifth(spark, data_dir):
    series = predict_holdout(select(data_dir)).sort_values(["ts", "row_id"])
    expected = series.assign(row_no=range(1, len(series) + 1))[4 * len(series) // 5 :]
    assert_columns_match(models.prediction_series_tail(spark, data_dir), expected)


def test_chart_rows_are_written_in_order_from_offset(
    spark, sample_dir, tmp_path, sql_settings
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "chart"
    run_prediction_chart(
        spark, table_path(sample_dir, "model_rows"), str(output_dir), offset=7
    )
    lines = read_dataset_lines(output_dir, header="row_no,row_id,ts,price,predicted")
    n_test = select(sample_dir).is_test.sum()
    assert [int(line.split(",")[0]) for line in lines] == list(range(8, n_test + 1))


def test_missing_price_estimates(spark, data_dir):
    missing_price_pdf = select(
        data_dir,
        "SELECT * FROM minute_rows "
        "WHERE isfinite(dominance) AND isfinite(cap) AND isfinite(price) IS NOT TRUE",
    )
    expected = with_predictions(select(data_dir), missing_price_pdf)
    assert_columns_match(models.missing_price_estimates(spark, data_dir), expected)


def test_cross_validation(spark, data_dir):
    pdf, expected = select(data_dir), []
    for fold, test in pdf.groupby(pdf.epoch_s // 300 % 5):
        train = pdf.drop(test.index)
        mse = ((with_predictions(train, test).predicted - test.price) ** 2).mean()
        expected.append(
            (fold, len(train), len(test), mse, 1 - mse / test.price.var(ddof=0))
        )
    assert_rows(models.linear_cross_validation(spark, data_dir), expected, TOLERANCE)


def test_backtest(spark, data_dir):
    pdf, expected = select(data_dir), []
    months = pdf.ts.dt.strftime("%Y-%m")
    for month in sorted(set(months))[12:]:
        train = pdf[months < month]
        test = pdf[months == month]
        error = with_predictions(train, test).predicted - test.price
        metrics = (error**2).mean() ** 0.5, error.abs().mean()
        expected.append((month, len(train), len(test), *metrics))
    assert expected
    assert_rows(models.walk_forward_backtest(spark, data_dir), expected, TOLERANCE)


def query_complete_minutes(data_dir, market_sql):
    query = f"SELECT *, epoch(minute_label::TIMESTAMP)::BIGINT AS epoch_s FROM ({market_sql})"
    return run_sql(query, data_dir).to_pandas().dropna()


def test_trades_to_price_model(spark, data_dir):
    expected = predict_holdout(
        query_complete_minutes(data_dir, market.MINUTE_MARKET_TABLE_SQL)
    )
    assert_columns_match(models.trades_to_price_model(spark, data_dir), expected)


def test_stream_price_scoring(spark, data_dir):
    market_sql = f"""
        WITH {sql.FEED_TRADES}, {sql.SERIES}
        SELECT {sql.MINUTE_LABEL}, dominance, cap, avg(price) AS price
        FROM blendable JOIN minute_pct USING (minute) JOIN minute_cap USING (minute)
        WHERE currency = 'USD' GROUP BY ALL"""
    expected = with_predictions(
        select(data_dir), query_complete_minutes(data_dir, market_sql)
    )
    assert_columns_match(streams.stream_price_scoring(spark, data_dir), expected)


@pytest.mark.parametrize("n_rows", [1, 2, 50])
def test_fit_linear_handles_constant_and_collinear_features(spark, n_rows):
    rows = [
        (1_500_000_000 + 60 * n, 0.1, 1e11 + 7e5 * n, 3.0 + n) for n in range(n_rows)
    ]
    df = make_df(spark, EXAMPLE_SCHEMA, rows).repartition(7)
    model = fit_linear(df)
    assert model.slopes["dominance"] == 0
    assert_rows(model.predict(df), [(*row, row[-1]) for row in rows], TOLERANCE)


def test_constant_feature_has_null_coefficients_and_correlation(spark):
    df = make_df(
        spark, EXAMPLE_SCHEMA, [(n, 0.1, 0.7, 640.1) for n in range(21)]
    ).repartition(7)
    expected = [(1970, name, 21, None, None, None) for name in ("dominance", "cap")]
    assert_rows(
        yearly_feature_fits(df), [*expected, (1970, "epoch_s", 21, 0.0, 640.1, None)]
    )


def test_cross_validation_returns_no_rows_for_single_fold(spark):
    df = make_df(spark, EXAMPLE_SCHEMA, [(0, 1.0, 1.0, 1.0), (1_500, 2.0, 3.0, 4.0)])
    assert_rows(cross_validate_linear(df), [])
