"""Shared classifier training utilities: bounded sampling, optimisation and calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tickloom.llm.frames import materialize, text_or_empty
from tickloom.sources.tables import create_literal_df

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Texts are never truncated to fit."""

    texts_per_label: int = 2_000
    total_bytes: int = 4 << 20


class Sample(NamedTuple):
    """Sampled documents and labels, weighted by the number of labelled rows each represents."""

    ids: pa.Array
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Take a stratified sample within ``limits``, alternating between labels 0 and 1.

    Documents are selected in ``doc_id`` hash order. Rows of ``labels`` with any other value, or
    with no matching document, are ignored. Rows that share a ``doc_id`` are deduplicated to one
    example with the maximum text and the maximum label.
    """
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    valid_labels = materialize(
        valid_labels.withColumn("draw", xxhash64("doc_id")), "labels"
    )
    negatives, positives = (
        valid_labels.filter(col("label") == value)
        .orderBy("draw")
        .limit(limits.texts_per_label)
        for value in (0, 1)
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "draw", "label")
        .agg(F.max(make_valid_utf8(text_or_empty())).alias("text"))
    )
    candidates = materialize(
        candidates.withColumn("size", octet_length("text")), "sample"
    )
    sizes = candidates.select("draw", "label", "size").collect()
    selected_keys = create_literal_df(
        docs.sparkSession, _select_round_robin(sizes, limits.total_bytes), "draw long"
    )
    sample = candidates.join(broadcast(selected_keys), "draw").toArrow().sort_by("draw")

    sample_labels = sample["label"].to_numpy()
    label_counts = np.array(
        valid_labels.agg(*(count_if(col("label") == v) for v in (0, 1))).first()
    )
    weights = (
        label_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    ids = sample["doc_id"].combine_chunks()
    texts = sample["text"].combine_chunks()
    return Sample(ids, texts, sample_labels == 1, weights)


def _select_round_robin(
    sizes: list[tuple[int, int, int]], byte_budget: int
) -> list[list[int]]:
    """Return the sampling keys of texts that fit in ``byte_budget``, alternating between labels."""
    queues = [
        sorted((key, size) for key, label, size in sizes if label == v) for v in (0, 1)
    ]
    selected_keys = []
    for _, (key, size) in sorted(
        entry for queue in queues for entry in enumerate(queue)
    ):
        if size <= byte_budget:
            byte_budget -= size
            selected_keys.append([key])
    return selected_keys


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    params, history = initial_params, deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        if -gradient @ step < 1e-9 * (1 + abs(loss)):
            break
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted logistic loss and its gradient with respect to the logits."""
    losses = np.logaddexp(0, logits) - targets * logits
    return weights @ losses, weights * (sigmoid(logits) - targets)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a text's raw scores to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        # Round to float32 because a score's low-order digits depend on its position in the batch.
        return (
            sigmoid(scores @ self.slopes + self.intercept)
            .astype(np.float32)
            .astype(float)
        )


def calibrate(scores: np.ndarray, sample: Sample) -> Calibration:
    """Fit Platt scaling on a sample containing both labels, weighted to the population's priors.

    Platt's smoothed targets keep the coefficients finite when the labels are perfectly separable.
    """
    n_positive = sample.labels.sum()
    n_negative = (~sample.labels).sum()
    targets = np.where(
        sample.labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = sample.weights / sample.weights.mean()
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradient = log_loss(design_matrix @ coefficients, targets, weights)
        return loss, logit_gradient @ design_matrix

    coefficients = minimize(objective, np.zeros(design_matrix.shape[1]), max_steps=100)
    return Calibration(coefficients[:-1], coefficients[-1])
