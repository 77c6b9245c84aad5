"""Distributed training of a neural network regressor with one hidden ReLU layer.

Spark ML has no neural regressor, so training uses local SGD with model averaging (Zinkevich et
al., "Parallelized Stochastic Gradient Descent"). The examples are randomly sharded once. In each
epoch, every task runs Adam over its shard from the same initial weights, and Spark averages the
results. Only the few hundred weights are collected to the driver.

Training is deterministic given the examples and :class:`Training`, regardless of cluster
size, row order or input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from tickloom.models import network
from tickloom.models.features import FEATURES, LABEL
from tickloom.models.linear import Moments, compute_moments
from tickloom.workspace import materialize

# Serialize this small module with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(network)

# Significant digits to keep, since the trailing digits of a mean depend on partitioning.
_STABLE_DIGITS = 10


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Loss is the mean squared error divided by the price variance.

    The examples are split into ``n_shards`` shards, or more if needed to limit each to about
    ``max_shard_rows`` rows. Each shard takes one optimizer step per ``batch_rows`` examples.
    """

    n_shards: int = 4
    max_shard_rows: int = 1_000_000
    batch_rows: int = 32
    hidden_units: int = 100
    max_passes: int = 200
    learning_rate: float = 0.02
    tolerance: float = 1e-3
    patience: int = 3
    seed: int = 0

    def is_over(self, losses: list[float]) -> bool:
        """Return whether training has reached ``max_passes`` epochs or should stop early.

        It stops early if the last ``patience`` epochs improved the loss by less than ``tolerance``.
        """
        earlier = losses[: -self.patience]
        recent = losses[-self.patience :]
        plateaued = bool(earlier) and min(earlier) - min(recent) < self.tolerance
        return plateaued or len(losses) >= self.max_passes


@dataclass(frozen=True)
class NeuralModel:
    """A network trained for ``len(losses)`` epochs, with the state needed to resume training.

    ``mean`` and ``scale`` hold the standardization parameters for each feature, then the label.
    """

    n_train: int
    mean: list[float]
    scale: list[float]
    n_shards: int
    state: list[list[float]]
    losses: list[float]

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a column with the predicted price in USD."""
        weights = np.array(self.state[0])

        @arrow_udf("double")
        def forward(*inputs: pa.Array) -> pa.Array:
            columns = [column.to_numpy(zero_copy_only=False) for column in inputs]
            return pa.array(network.forward(weights, columns))

        prediction = forward(*self.standardised()[:-1]) * self.scale[-1] + self.mean[-1]
        return df.withColumn(output_col, prediction)

    def standardised(self) -> list[Column]:
        """Return the standardized feature columns, followed by the standardized label."""
        column_stats = zip((*FEATURES, LABEL), self.mean, self.scale, strict=True)
        return [
            ((col(name) - mean) / scale).alias(name)
            for name, mean, scale in column_stats
        ]


def fit_neural(
    examples: DataFrame,
    training: Training = Training(),
    *,
    summary: Moments | None = None,
) -> NeuralModel | None:
    """Train a new network until the loss converges or the epoch limit is reached."""
    epoch_models = list(train_epochs(examples, training, summary=summary))
    return epoch_models[-1] if epoch_models else None


def train_epochs(
    examples: DataFrame,
    training: Training,
    model: NeuralModel | None = None,
    summary: Moments | None = None,
) -> Iterator[NeuralModel]:
    """Yield the model after each remaining epoch, resuming from ``model`` if given."""
    summary = summary or compute_moments(examples)
    if summary is None:
        return
    if model is None:
        model = _init_model(summary, training)
    elif model.n_train != summary.n or not np.allclose(
        model.mean, summary.mean, rtol=1e-9
    ):
        raise ValueError("the network has so far been trained on other examples")
    if training.is_over(model.losses):
        return
    shards = _shard_examples(examples, model)
    while not training.is_over(model.losses):
        model = _train_one_epoch(shards, model, training)
        yield model


def _init_model(summary: Moments, training: Training) -> NeuralModel:
    def round_stats(values: np.ndarray) -> list[float]:
        return [float(f"{value:.{_STABLE_DIGITS}g}") for value in values]

    n_shards = max(training.n_shards, math.ceil(summary.n / training.max_shard_rows))
    state = network.initial_state(
        len(FEATURES), training.hidden_units, training.seed
    ).tolist()
    return NeuralModel(
        summary.n,
        round_stats(summary.mean),
        round_stats(summary.scale),
        n_shards,
        state,
        [],
    )


def _shard_examples(examples: DataFrame, model: NeuralModel) -> DataFrame:
    """Hash-partition the examples into shards that are each representative of the dataset.

    Duplicates are salted with a sequence number first so that they do not cluster together.
    """
    columns = [*FEATURES, LABEL]
    salt = explode(sequence(lit(1), "count")).alias("copy_no")
    salted = examples.groupBy(columns).count().select(*columns, salt)
    row_hash = xxhash64(*salted.columns)
    shuffled = salted.repartition(model.n_shards, row_hash).sortWithinPartitions(
        row_hash
    )
    return materialize(shuffled.select(*model.standardised()))


def _train_one_epoch(
    shards: DataFrame, model: NeuralModel, training: Training
) -> NeuralModel:
    initial_state = np.array(model.state)
    n_train = model.n_train
    batch_size = training.batch_rows
    step_offset = len(model.losses) * math.ceil(n_train / model.n_shards / batch_size)
    learning_rate = training.learning_rate / (1 + len(model.losses))

    def train_shard(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state.copy()
        n_rows = 0
        squared_error = 0.0
        arrays = (
            np.column_stack([column.to_numpy() for column in c.columns]) for c in chunks
        )
        for step, batch in enumerate(
            network.iter_batches(arrays, batch_size), step_offset + 1
        ):
            gradient, batch_error = network.gradient(
                state[0], batch[:, :-1], batch[:, -1]
            )
            network.adam_step(state, gradient, step, learning_rate)
            n_rows = n_rows + len(batch)
            squared_error = squared_error + batch_error
        # Weight by shard size so that summing across shards gives the mean.
        partials = np.append(state.ravel() * n_rows, squared_error) / n_train
        yield pa.record_batch({"position": np.arange(len(partials)), "share": partials})

    # Sort before summing so floating-point rounding does not depend on task completion order.
    total = aggregate(
        sort_array(collect_list("share")), lit(0.0), lambda acc, x: acc + x
    )
    results = shards.mapInArrow(train_shard, "position bigint, share double")
    *state, loss = (
        value for _, value in sorted(results.groupBy("position").agg(total).collect())
    )
    return replace(
        model,
        state=np.reshape(state, initial_state.shape).tolist(),
        losses=[*model.losses, loss],
    )
