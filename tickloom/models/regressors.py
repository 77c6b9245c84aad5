"""Fit the three price models and compare their errors and feature importances."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickloom.models.base import PriceModel, predictions_by_model
from tickloom.models.features import FEATURES, LABEL, example_year
from tickloom.models.linear import fit_linear, compute_moments
from tickloom.models.neural import fit_neural
from tickloom.models.scores import mae, rmse
from tickloom.models.tree import fit_tree
from tickloom.workspace import run_concurrently

Models = Mapping[str, PriceModel | None]
Regressors = Mapping[str, Callable[..., PriceModel | None]]

REGRESSORS = {"linear": fit_linear, "tree": fit_tree, "neural": fit_neural}
# Feature values are permuted within random groups of about this many rows.
ROWS_PER_SWAP_GROUP = 10_000


def fit_all(train_df: DataFrame, regressors: Regressors = REGRESSORS) -> Models:
    """Fit all regressors concurrently on the same training set and return the models by name."""
    summary = compute_moments(train_df)
    fit_fns = list(regressors.values())
    models = run_concurrently(
        train_df.sparkSession, lambda fit: fit(train_df, summary=summary), fit_fns
    )
    return dict(zip(regressors, models, strict=True))


def yearly_errors(models: Models, test_df: DataFrame) -> DataFrame:
    """Compute error metrics and the mean price per model and calendar year.

    A single score across all years would hide how a model performs in low-price years.
    """
    return (
        predictions_by_model(models, test_df, "model_name")
        .groupBy("model_name", example_year())
        .agg(
            count("*").alias("n_test"),
            avg(LABEL).alias("mean_price"),
            avg("predicted").alias("mean_predicted"),
            rmse(),
            mae(),
        )
    )


def feature_importance(models: Models, test_df: DataFrame) -> DataFrame:
    """Compute each model's baseline RMSE and its RMSE with each feature randomly permuted.

    The more ``shuffled_rmse`` exceeds ``rmse``, the more the model relies on that feature
    (Breiman's permutation importance).
    """
    row_hash = xxhash64("row_id")
    n_groups = max(math.ceil(test_df.count() / ROWS_PER_SWAP_GROUP), 1)
    window = Window.partitionBy(pmod(row_hash, lit(n_groups))).orderBy(
        row_hash, "row_id"
    )
    permuted_cols = {
        f"next_{name}": coalesce(lead(name).over(window), first(name).over(window))
        for name in FEATURES
    }
    feature = col("feature")
    variants = (
        test_df.withColumns(permuted_cols)
        .withColumn("feature", explode(lit([None, *FEATURES])))
        .select(
            feature,
            LABEL,
            *(
                when(feature == name, col(f"next_{name}"))
                .otherwise(col(name))
                .alias(name)
                for name in FEATURES
            ),
        )
    )
    baseline = F.max(when(feature.isNull(), col("rmse"))).over(
        Window.partitionBy("model_name")
    )
    return (
        predictions_by_model(models, variants, "model_name")
        .groupBy("model_name", feature)
        .agg(rmse())
        .select(
            "model_name",
            feature,
            baseline.alias("rmse"),
            col("rmse").alias("shuffled_rmse"),
        )
        .filter(feature.isNotNull())
    )
