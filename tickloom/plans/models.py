"""Queries that train and evaluate models predicting price from time, dominance and market cap.

An *example* is a row of the minute table with a valid minute and finite values. Examples in every
fifth five-minute slot are held out as the *test* set; the rest form the *training* set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.time import HOUR, MINUTE
from tickloom.jobs import prediction
from tickloom.jobs.chains import run_trades_to_model
from tickloom.jobs.refresh import run_model_refresh
from tickloom.models import evaluation, regressors
from tickloom.models.base import prediction_series
from tickloom.models.features import build_examples, is_test, split
from tickloom.models.forecast import forecast_next_hour
from tickloom.models.linear import fit_linear
from tickloom.models.neural import Training, fit_neural
from tickloom.models.store import load_latest_model
from tickloom.models.tree import fit_tree
from tickloom.operators.prices import positive_usd_sums
from tickloom.plans import sql
from tickloom.sources.tables import (
    create_literal_df,
    load,
    read_landed_tables,
    table_path,
)
from tickloom.sources.warehouse import Warehouse
from tickloom.workspace import materialize, new_scratch_path

PASSES_BEFORE_STOP = 2


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(load(spark, data_dir, "model_rows"))


def model_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all examples with a deterministic train/test split flag."""
    return _load_examples(spark, data_dir).select("*", is_test())


MODEL_TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.EXAMPLES}
SELECT row_id, epoch_s, dominance, cap, price, is_test FROM examples"""


def price_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear, tree and neural regressors, and evaluate each on the test set."""
    scratch_dir = new_scratch_path(spark, "price-prediction")
    return prediction.run_price_prediction(
        spark, table_path(data_dir, "model_rows"), scratch_dir
    )


def trades_to_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the minute market table, fit the linear model on it, and predict on the test set."""
    warehouse = Warehouse.landed(data_dir, rates="fx_minutes")
    return run_trades_to_model(
        spark, warehouse, new_scratch_path(spark, "trades-to-model")
    )


def linear_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's intercept and its coefficients in USD per unit of each feature."""
    train, _ = split(_load_examples(spark, data_dir))
    model = fit_linear(train)
    terms = [(*term, model.n_train) for term in model.terms.items()] if model else []
    return create_literal_df(
        spark, terms, "term string, coefficient double, n_train bigint"
    )


def linear_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test prices for the least-squares linear model."""
    train, test = split(_load_examples(spark, data_dir))
    return prediction_series(fit_linear(train), test)


def tree_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test prices for a single deep regression tree."""
    train, test = split(_load_examples(spark, data_dir))
    return prediction_series(fit_tree(train), test)


def neural_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test prices for a neural network with 100 hidden units."""
    train, test = split(_load_examples(spark, data_dir))
    return prediction_series(fit_neural(train), test)


def neural_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt neural network training, resume it, and return the loss of each saved pass.

    ``resumed`` flags the passes run after restoring the checkpoint.
    """
    input_path = table_path(data_dir, "model_rows")
    checkpoint_dir = new_scratch_path(spark, "neural-state")
    prediction.run_neural_training(
        spark, input_path, checkpoint_dir, Training(max_passes=PASSES_BEFORE_STOP)
    )
    loss_history = prediction.run_neural_training(spark, input_path, checkpoint_dir)
    return loss_history.withColumn("resumed", col("pass_no") > PASSES_BEFORE_STOP)


def _run_prediction_chart(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    input_path = table_path(data_dir, "model_rows")
    scratch_dir = new_scratch_path(spark, "prediction-chart")
    selected_regressors = {kind: regressors.REGRESSORS[kind] for kind in kinds}
    return prediction.run_prediction_chart(
        spark, input_path, scratch_dir, regressors=selected_regressors
    )


def prediction_series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual and predicted test prices for the linear model.

    Rows are numbered in time order for plotting.
    """
    return _run_prediction_chart(spark, data_dir, "linear").drop("model_name")


def tree_neural_series_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actual and predicted test prices for the tree and neural model charts."""
    return _run_prediction_chart(spark, data_dir, "tree", "neural")


def price_model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved linear model against one updated with new data, on the latest week."""
    scratch_dir = new_scratch_path(spark, "model-refresh")
    export_path = table_path(data_dir, "model_rows")
    warehouse = Warehouse.landed(data_dir, "fx_minutes")
    return run_model_refresh(
        spark, export_path, warehouse, f"{scratch_dir}/history", f"{scratch_dir}/model"
    )


def _estimate_with_saved_model(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    model_dir = new_scratch_path(spark, f"{kind}-model")
    prediction.run_model_fit(spark, table_path(data_dir, "model_rows"), model_dir, kind)
    model_rows = load(spark, data_dir, "model_rows")
    return prediction.estimate_missing_prices(
        model_rows, load_latest_model(spark, model_dir)
    )


def missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model on all examples, then reload it to impute missing prices."""
    return _estimate_with_saved_model(spark, data_dir, "linear")


def tree_missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with a saved tree, which fits far better than the linear model."""
    return _estimate_with_saved_model(spark, data_dir, "tree")


def baseline_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for a baseline that predicts the daily mean price."""
    return evaluation.score_daily_mean_baseline(_load_examples(spark, data_dir))


BASELINE_PRICE_SCORES_SQL = f"""
WITH {sql.EXAMPLES},
train AS (SELECT * FROM examples WHERE NOT is_test),
day_means AS (SELECT ts::DATE AS day, avg(price) AS mean FROM train GROUP BY 1),
guessed AS (
    SELECT price, coalesce(mean, (SELECT avg(price) FROM train)) AS guess
    FROM examples LEFT JOIN day_means ON ts::DATE = day WHERE is_test
),
scored AS (SELECT *, price - guess AS error FROM guessed)
SELECT count(*) AS n_test,
    CASE WHEN count(DISTINCT price) > 1 THEN 1 - avg(error ** 2) / var_pop(price) END AS r2,
    CASE WHEN count(DISTINCT guess) > 1 THEN 1 - avg(error ** 2) / var_pop(guess) END AS r2_swapped,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM scored"""


def single_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate price regression per feature and year to show how relationships drift."""
    return evaluation.yearly_feature_fits(_load_examples(spark, data_dir))


SINGLE_FEATURE_FITS_SQL = f"""
WITH {sql.EXAMPLES},
points AS (
    SELECT year(ts)::INT AS price_year, price, unnest(['epoch_s', 'dominance', 'cap']) AS feature,
        unnest([epoch_s::DOUBLE, dominance, cap]) AS value
    FROM examples
)
SELECT price_year, feature, count(*) AS n_rows,
    CASE WHEN count(DISTINCT value) > 1 THEN regr_slope(price, value) END AS slope,
    CASE WHEN count(DISTINCT value) > 1 THEN regr_intercept(price, value) END AS intercept,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT price) > 1
        THEN corr(price, value) END AS correlation
FROM points GROUP BY price_year, feature"""


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model to avoid relying on a single split."""
    return evaluation.cross_validate_linear(_load_examples(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each month, training only on prior months (at least twelve)."""
    return evaluation.backtest_linear(_load_examples(spark, data_dir))


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths 2, 4, 8 and 16 on the validation set; score the best on the test set."""
    return evaluation.search_tree_depth(_load_examples(spark, data_dir))


def model_errors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly test errors of all three models, along with each year's mean price."""
    train, test = split(materialize(_load_examples(spark, data_dir)))
    return regressors.yearly_errors(regressors.fit_all(train), test)


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for each model on the test set."""
    train, test = split(materialize(_load_examples(spark, data_dir)))
    return regressors.feature_importance(regressors.fit_all(train), test)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hourly USD price one hour ahead over the last 20% of the trading period."""
    minute_totals = positive_usd_sums(
        *read_landed_tables(spark, data_dir, "trades", "fx_minutes")
    )
    mean_price = (F.sum("usd_sum") / F.sum("n_trades")).alias("price")
    return forecast_next_hour(
        minute_totals.groupBy(HOUR.of_bucket(MINUTE)).agg(mean_price)
    )
