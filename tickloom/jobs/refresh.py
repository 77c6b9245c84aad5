"""Retrain the price model and promote the candidate only if it outperforms the saved model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tickloom.functions.numbers import floor_div
from tickloom.functions.time import DAY, MINUTE
from tickloom.models.base import predictions_by_model
from tickloom.models.features import FEATURES, LABEL, build_examples
from tickloom.models.linear import fit_linear
from tickloom.models.scores import rmse
from tickloom.models.store import load_latest_model, load_model, save_model
from tickloom.operators.market import minute_indicators
from tickloom.operators.prices import blend, blended_price, trade_usd_legs
from tickloom.sinks.table import StoredTable
from tickloom.sources.model_input import read_model_rows
from tickloom.sources.tables import create_literal_df
from tickloom.sources.warehouse import Warehouse
from tickloom.workspace import materialize

HELD_OUT_DAYS = 7

# Two fits on the same data differ by floating-point error, which should not trigger a promotion.
_TIE_MARGIN = 1 - 1e-9
_REPORT_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, rmse double, chosen boolean"
)


class TrainingHistory:
    """Persisted training examples: a historical export plus each market minute built since."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "epoch_s bigint, dominance double, cap double, price double, built boolean"
        )
        self.table = StoredTable(
            spark, path, schema, floor_div("epoch_s", 365 * DAY.seconds)
        )

    def start_from(self, model_rows: DataFrame) -> None:
        """Seed the table from the export, unless it already contains exported examples."""
        if self.exported().isEmpty():
            self.table.write(
                build_examples(model_rows).select(*FEATURES, LABEL, _built_flag(False))
            )

    def extend(self, minutes: DataFrame) -> None:
        """Upsert built minutes, since late-arriving trades can change previously built rows."""
        minutes = materialize(minutes.select(*FEATURES, LABEL, _built_flag(True)))
        affected_partitions = self.table.partitions_of(minutes)
        unchanged = self.table.read(affected_partitions).join(
            minutes, ["epoch_s", "built"], "left_anti"
        )
        self.table.write(minutes.unionByName(unchanged), replacing=affected_partitions)

    def exported(self) -> DataFrame:
        """Return the examples that came from the export."""
        return self.table.read().filter(~col("built"))


def _built_flag(value: bool) -> Column:
    return lit(value).alias("built")


def run_model_refresh(
    spark: SparkSession,
    export_path: str,
    warehouse: Warehouse,
    history_dir: str,
    model_dir: str,
) -> DataFrame:
    """Update the training history and evaluate a new linear model against the saved one.

    The ``current`` model is the latest in ``model_dir``; the first run fits it on the export. The
    ``candidate`` is fitted on the full history except the last week of built minutes, which is the
    holdout set for both. If its RMSE is lower, it is saved and becomes the model used for scoring.
    Returns one row per model, or no rows if either exported or built examples are missing.
    """
    history = TrainingHistory(spark, history_dir)
    history.start_from(read_model_rows(spark, export_path))
    history.extend(_build_complete_minutes(*warehouse.read(spark)))
    examples = history.table.read()
    latest_epoch_s, n_exported = examples.agg(
        F.max(when(col("built"), col("epoch_s"))), count_if(~col("built"))
    ).first()
    if latest_epoch_s is None or not n_exported:
        return create_literal_df(spark, [], _REPORT_SCHEMA)

    if load_latest_model(spark, model_dir) is None:
        save_model(spark, fit_linear(history.exported()), model_dir)
    is_holdout = col("built") & (
        col("epoch_s") > latest_epoch_s - HELD_OUT_DAYS * DAY.seconds
    )
    candidate = fit_linear(examples.filter(~is_holdout))
    models = {"current": load_model(spark, model_dir), "candidate": candidate}
    by_model = predictions_by_model(
        models, examples.filter(is_holdout), "model_name"
    ).groupBy("model_name")
    scores = {
        row.model_name: row
        for row in by_model.agg(count("*").alias("n"), rmse()).collect()
    }
    best_model_name = "current"
    if scores["candidate"].rmse < scores["current"].rmse * _TIE_MARGIN:
        best_model_name = "candidate"
        save_model(spark, candidate, model_dir)
    report = [
        (
            name,
            model.n_train,
            scores[name].n,
            scores[name].rmse,
            name == best_model_name,
        )
        for name, model in models.items()
    ]
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _build_complete_minutes(
    trades: DataFrame, quotes: DataFrame, dominance: DataFrame, market_cap: DataFrame
) -> DataFrame:
    """Return the minutes that have dominance, market cap and price values."""
    prices = blend(trade_usd_legs(trades, quotes)).select("minute", blended_price())
    minutes = minute_indicators(dominance, market_cap).dropna().join(prices, "minute")
    return minutes.withColumn("epoch_s", col("minute") * MINUTE.seconds)
