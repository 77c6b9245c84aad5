"""Versioned storage for fitted models, so that other jobs can score without retraining."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tickloom.models.base import PriceModel
from tickloom.models.linear import LinearModel
from tickloom.models.neural import NeuralModel, Training, train_epochs
from tickloom.models.tree import TreeModel
from tickloom.sinks.journal import Journal

_MODEL_CLASSES = {cls.__name__: cls for cls in (LinearModel, TreeModel, NeuralModel)}


def save_model(spark: SparkSession, model: PriceModel, model_dir: str) -> None:
    """Atomically save a model as the latest version in ``model_dir``."""
    record = {"kind": type(model).__name__, **vars(model)}
    if isinstance(model, TreeModel):
        record["stages"] = f"tree-{uuid.uuid4().hex}"
        pipeline = PipelineModel([record.pop("binning"), record.pop("tree")])
        pipeline.save(f"{model_dir}/{record['stages']}")
    journal = Journal(spark, model_dir)
    journal.add(journal.latest()[0] + 1, record)


def load_latest_model(spark: SparkSession, model_dir: str) -> PriceModel | None:
    """Load the latest model from ``model_dir``, or return ``None`` if there is none."""
    _, record = Journal(spark, model_dir).latest()
    if record is None:
        return None
    if stages_dir := record.pop("stages", None):
        record["binning"], record["tree"] = PipelineModel.load(
            f"{model_dir}/{stages_dir}"
        ).stages
    return _MODEL_CLASSES[record.pop("kind")](**record)


def load_model(spark: SparkSession, model_dir: str) -> PriceModel:
    """Load the latest model from ``model_dir``, raising ``FileNotFoundError`` if there is none."""
    model = load_latest_model(spark, model_dir)
    if model is None:
        raise FileNotFoundError(f"no model is saved in {model_dir}")
    return model


def resume_training(
    examples: DataFrame, training: Training, model_dir: str
) -> NeuralModel | None:
    """Resume training the network from its latest checkpoint in ``model_dir``.

    A checkpoint is saved after every epoch. The result is identical to an uninterrupted run.
    """
    spark = examples.sparkSession
    model = checkpoint = load_latest_model(spark, model_dir)
    if checkpoint and not isinstance(checkpoint, NeuralModel):
        raise ValueError(
            f"{model_dir} holds a {type(checkpoint).__name__}, not a network"
        )
    for model in train_epochs(examples, training, checkpoint):
        save_model(spark, model, model_dir)
    return model
