"""Shared interface and prediction helpers for the price models."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from tickloom.models.features import LABEL, example_time


class PriceModel(Protocol):
    """A fitted model. The ``fit_*`` functions return one, or ``None`` for an empty training set."""

    n_train: int

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add each row's predicted price in USD as ``output_col``."""


def predict(model: PriceModel | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column. The result is empty if ``model`` is ``None``."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("double")).limit(0)
    return model.predict(df)


def prediction_series(model: PriceModel | None, df: DataFrame) -> DataFrame:
    """Examples as ``(row_id, ts, price, predicted)``."""
    return predict(model, df).select("row_id", example_time(), LABEL, "predicted")


def predictions_by_model(
    models: Mapping[str | int, PriceModel | None], df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row per input row and model, with ``key_col`` and ``predicted``, in one scan."""
    scored = df
    output_cols = [f"_model_{index}" for index in range(len(models))]
    for output_col, model in zip(output_cols, models.values(), strict=True):
        null_value = lit(None).cast("double")
        scored = (
            model.predict(scored, output_col)
            if model
            else scored.withColumn(output_col, null_value)
        )
    prediction_map = map_from_arrays(lit(list(models)), array(*output_cols))
    return scored.select(
        *df.columns, explode(prediction_map).alias(key_col, "predicted")
    )
