"""Price model jobs: input preparation, training, evaluation and inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickloom.functions.time import parse_minute_label
from tickloom.models.base import PriceModel, predict, predictions_by_model
from tickloom.models.evaluation import CHART_OFFSET, series_tail
from tickloom.models.features import (
    LABEL,
    example_time,
    build_examples,
    split_examples_and_rejects,
    split,
    unlabeled_rows,
)
from tickloom.models.neural import Training
from tickloom.models.regressors import REGRESSORS, Regressors, fit_all
from tickloom.models.scores import r2, r2_swapped
from tickloom.models.store import resume_training, save_model
from tickloom.operators.ordered import latest_rows
from tickloom.sinks.csv import write_dataset, write_sorted
from tickloom.sinks.log import quarantine_rows
from tickloom.sources.model_input import read_model_rows
from tickloom.sources.tables import create_literal_df
from tickloom.workspace import materialize

log = logging.getLogger(__name__)


def run_compaction(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "error"
) -> DataFrame:
    """Deduplicate by minute, keeping the most recently appended row.

    Writes the rows to ``output_path`` as headerless CSV and returns them, each with its ``row_id``
    and its minute's row count before deduplication.
    """
    df = read_model_rows(spark, input_path)
    measures = ["dominance", "cap", "price"]
    order_cols = [name for name in ("written_at", "row_id") if name in df.columns]
    minutes = materialize(
        latest_rows(
            df, ["minute_text"], [*order_cols, *measures], count("*").alias("n_rows")
        )
        .filter(parse_minute_label(col("minute_text")).isNotNull())
        .select(col("minute_text").alias("minute_label"), "row_id", *measures, "n_rows")
    )
    write_dataset(minutes.select("minute_label", *measures), output_path, mode)
    return minutes


def run_price_prediction(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    mode: str = "error",
    regressors: Regressors = REGRESSORS,
) -> DataFrame:
    """Fit and evaluate the regressors on a shared 80/20 train/test split of a minute table.

    Writes three datasets to ``output_dir``: rejected rows (``unusable``), each model's actual and
    predicted test prices in time order (``series``), and the returned ``scores``.
    """
    examples, rejected = split_examples_and_rejects(read_model_rows(spark, input_path))
    quarantine_rows(rejected, f"{output_dir}/unusable", "rows are unusable", mode)
    train, test = split(examples)
    models = fit_all(train, regressors)
    series = materialize(
        predictions_by_model(models, test, "model_name").select(
            "model_name", "row_id", example_time(), LABEL, "predicted"
        )
    )
    write_sorted(
        series, f"{output_dir}/series", ["ts", "row_id"], mode, per="model_name"
    )
    train_counts = [
        (name, model.n_train if model else 0) for name, model in models.items()
    ]
    metrics = series.groupBy("model_name").agg(
        count("*").alias("n_test"), r2(), r2_swapped()
    )
    scores = materialize(
        create_literal_df(spark, train_counts, "model_name string, n_train bigint")
        .join(metrics, "model_name", "left")
        .fillna(0, ["n_test"])
    )
    write_sorted(scores, f"{output_dir}/scores", ["model_name"], mode)
    return scores


def run_prediction_chart(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    offset: int = CHART_OFFSET,
    mode: str = "error",
    regressors: Regressors | None = None,
) -> DataFrame:
    """Write the latest actual and predicted test prices in time order for charting.

    Defaults to the linear model. With multiple ``regressors``, the output is partitioned by model.
    """
    regressors = regressors or {"linear": REGRESSORS["linear"]}
    train, test = split(materialize(build_examples(read_model_rows(spark, input_path))))
    tail = series_tail(test.select("*", example_time()), offset)
    series = predictions_by_model(fit_all(train, regressors), tail, "model_name")
    series = materialize(
        series.dropna().select(
            "model_name", "row_no", "row_id", "ts", LABEL, "predicted"
        )
    )
    if len(regressors) > 1:
        write_sorted(series, output_dir, ["row_no"], mode, per="model_name")
    else:
        write_sorted(series.drop("model_name"), output_dir, ["row_no"], mode)
    return series


def run_model_fit(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    model_name: str = "linear",
    regressors: Regressors = REGRESSORS,
) -> None:
    """Fit the named regressor on all examples and save it, or log a warning if there are none."""
    if model := regressors[model_name](
        build_examples(read_model_rows(spark, input_path))
    ):
        save_model(spark, model, model_dir)
    else:
        log.warning("%s has no usable rows, so no model was saved", input_path)


def estimate_missing_prices(
    model_rows: DataFrame, model: PriceModel | None
) -> DataFrame:
    """Return ``(row_id, ts, predicted)`` for the rows that have all features but no price."""
    return predict(model, unlabeled_rows(model_rows)).select(
        "row_id", example_time(), "predicted"
    )


def run_neural_training(
    spark: SparkSession,
    input_path: str,
    checkpoint_dir: str,
    config: Training = Training(),
) -> DataFrame:
    """Train the network on the training split, resuming from the latest per-epoch checkpoint.

    Returns one row per epoch completed so far, with ``loss`` (mean squared error normalized by the
    price variance) and ``rmse`` (root mean squared error in USD).
    """
    train, _ = split(build_examples(read_model_rows(spark, input_path)))
    model = resume_training(train, config, checkpoint_dir)
    losses = model.losses if model else []
    metrics = [
        (epoch, loss, loss**0.5 * model.scale[-1])
        for epoch, loss in enumerate(losses, start=1)
    ]
    return create_literal_df(spark, metrics, "pass_no int, loss double, rmse double")
