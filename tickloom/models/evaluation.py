"""Price model evaluation: baselines, cross-validation, backtesting and tree depth tuning."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import DAY, month_label
from tickloom.models.base import predictions_by_model
from tickloom.models.features import (
    FEATURES,
    LABEL,
    TEST_FOLD,
    example_year,
    fold,
    split,
)
from tickloom.models.linear import LinearModel, compute_moments_by_group
from tickloom.models.scores import mae, mse, r2, r2_swapped, rmse, varies
from tickloom.models.tree import build_histogram
from tickloom.operators.joins import lookup_join, with_join_hint
from tickloom.operators.ordered import number_rows
from tickloom.sources.tables import create_literal_df
from tickloom.workspace import run_concurrently

VALIDATION_FOLD = 1
TREE_DEPTHS = (2, 4, 8, 16)
MIN_HISTORY_MONTHS = 12
# Number of oldest test rows to omit from prediction charts.
CHART_OFFSET = 400_000


def series_tail(series: DataFrame, offset: int = CHART_OFFSET) -> DataFrame:
    """Number a prediction series in time order and skip ``offset`` rows, capped at 80% of rows."""
    n_skipped = least(lit(offset), floor_div(4 * col("n_rows"), 5))
    return (
        number_rows(series, ["ts", "row_id"])
        .filter(col("row_no") > n_skipped)
        .drop("n_rows")
    )


def score_daily_mean_baseline(examples: DataFrame) -> DataFrame:
    """Score a baseline that predicts the daily training mean, falling back to the overall mean."""
    train, test = split(examples.withColumn("day", DAY.of_epoch("epoch_s")))
    day_means = train.groupBy("day").agg(avg(LABEL).alias("day_mean"))
    overall_mean = train.agg(avg(LABEL)).scalar()
    return (
        lookup_join(test, day_means, ["day"], "left")
        .withColumn("predicted", coalesce("day_mean", overall_mean))
        .agg(count("*").alias("n_test"), r2(), r2_swapped(), rmse(), mae())
    )


def yearly_feature_fits(examples: DataFrame) -> DataFrame:
    """Fit a univariate linear regression of price on each feature, per calendar year."""
    correlation = try_divide(
        covar_pop(LABEL, "value"), stddev_pop(LABEL) * stddev_pop("value")
    )
    clamped = least(greatest(correlation, lit(-1.0)), lit(1.0))
    return (
        examples.select(example_year(), LABEL, *FEATURES)
        .unpivot(["price_year", LABEL], list(FEATURES), "feature", "value")
        .groupBy("price_year", "feature")
        .agg(
            count("*").alias("n_rows"),
            when(varies("value"), regr_slope(LABEL, "value")).alias("slope"),
            when(varies("value"), regr_intercept(LABEL, "value")).alias("intercept"),
            when(varies("value") & varies(LABEL), clamped).alias("correlation"),
        )
    )


def _predict_by_group(
    examples: DataFrame, group_col: str, models: Mapping[int | str, LinearModel]
) -> DataFrame:
    """Add ``n_train`` and ``predicted`` from each group's model, dropping groups without one."""
    schema = f"{group_col} {dict(examples.dtypes)[group_col]}, n_train bigint, intercept double"
    schema += "".join(f", {name}_slope double" for name in FEATURES)
    rows = [
        (key, model.n_train, *model.terms.values()) for key, model in models.items()
    ]
    coefs = create_literal_df(examples.sparkSession, rows, schema)
    prediction = sum(
        (col(name) * col(f"{name}_slope") for name in FEATURES), col("intercept")
    )
    return examples.join(with_join_hint(coefs, len(models)), group_col).withColumn(
        "predicted", prediction
    )


def cross_validate_linear(examples: DataFrame) -> DataFrame:
    """Run k-fold cross-validation of the linear model, with one scan to fit and one to score."""
    df = examples.withColumn("fold", fold())
    moments = compute_moments_by_group(df, "fold")
    models = {
        held_out: reduce(
            operator.add, (moments[k] for k in moments if k != held_out)
        ).fit()
        for held_out in moments
        if len(moments) > 1
    }
    return (
        _predict_by_group(df, "fold", models)
        .groupBy("fold", "n_train")
        .agg(count("*").alias("n_test"), mse(), r2())
    )


def backtest_linear(
    examples: DataFrame, min_history: int = MIN_HISTORY_MONTHS
) -> DataFrame:
    """Backtest the linear model monthly on an expanding window of ``min_history``+ prior months."""
    if min_history < 1:
        raise ValueError("a forecast needs at least one month of history")
    df = examples.withColumn("month_label", month_label(DAY.of_epoch("epoch_s")))
    monthly_moments = compute_moments_by_group(df, "month_label")
    cumulative = list(accumulate(monthly_moments.values()))[min_history - 1 : -1]
    models = {
        month: moments.fit()
        for month, moments in zip(
            list(monthly_moments)[min_history:], cumulative, strict=True
        )
    }
    return (
        _predict_by_group(df, "month_label", models)
        .groupBy("month_label", "n_train")
        .agg(count("*").alias("n_test"), rmse(), mae())
    )


def search_tree_depth(
    examples: DataFrame, depths: Sequence[int] = TREE_DEPTHS
) -> DataFrame:
    """Fit a tree per depth, select the best by validation R2, and report only its test R2."""
    df = examples.withColumn("fold", fold())
    is_held_out = col("fold").isin(TEST_FOLD, VALIDATION_FOLD)
    histogram = build_histogram(df.filter(~is_held_out))
    trees = dict.fromkeys(depths)
    if histogram:
        trees = dict(
            zip(
                depths,
                run_concurrently(df.sparkSession, histogram.grow, depths),
                strict=True,
            )
        )
    scores = (
        predictions_by_model(trees, df.filter(is_held_out), "max_depth")
        .groupBy("max_depth", "fold")
        .agg(count("*").alias("n"), r2())
    )
    candidates = create_literal_df(
        df.sparkSession, [(depth,) for depth in depths], "max_depth int"
    )
    is_validation = col("fold") == VALIDATION_FOLD
    rank_window = Window.orderBy(desc_nulls_last("validation_r2"), "max_depth")
    return (
        scores.unionByName(candidates, allowMissingColumns=True)
        .groupBy("max_depth")
        .agg(
            F.sum(when(is_validation, col("n")).otherwise(0)).alias("n_validation"),
            F.max(when(is_validation, col("r2"))).alias("validation_r2"),
            F.max(when(~is_validation, col("r2"))).alias("test_r2"),
        )
        .withColumn("chosen", row_number().over(rank_window) == 1)
        .select(
            "max_depth",
            lit(histogram.n_train if histogram else 0).cast("long").alias("n_train"),
            "n_validation",
            "validation_r2",
            "chosen",
            when(col("chosen"), col("test_r2")).alias("test_r2"),
        )
    )
