"""Ordinary least squares from a single aggregation pass over the examples.

Epoch seconds and market caps are large relative to their variation, so raw sums of squares would
lose most of their precision. Spark's covariance aggregates use centred values and their results
can be merged, so any number of folds or months can be fitted from a single scan.
"""

from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from tickloom.models.features import FEATURES, LABEL

_VARIABLES = (*FEATURES, LABEL)

# Relative singular value cutoff below which the standardised features are treated as collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """``price = intercept + sum(slope * feature)``, in the units of the input."""

    intercept: float
    slopes: dict[str, float]
    n_train: int

    @property
    def terms(self) -> dict[str, float]:
        """The intercept and feature slopes, keyed by name."""
        return {"intercept": self.intercept, **self.slopes}

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add each row's predicted price as ``output_col``."""
        prediction = sum(
            (col(name) * slope for name, slope in self.slopes.items()), self.intercept
        )
        return df.withColumn(output_col, prediction)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares, ordered as the features followed by the price."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Build moments from a row of aggregates."""
        covariance = np.reshape(row.covariance, (len(_VARIABLES), -1))
        return cls(
            row.n, np.array(row.mean), covariance, np.array(row.low), np.array(row.high)
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of examples (Chan, Golub and LeVeque)."""
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            n,
            self.mean + weight * delta,
            within_cov + weight * (1 - weight) * np.outer(delta, delta),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant variables. Rounding error can give a constant nonzero variance."""
        return (self.low < self.high) & (self.covariance.diagonal() > 0)

    @property
    def scale(self) -> np.ndarray:
        """Each variable's standard deviation, or 1 for a constant."""
        return np.sqrt(np.where(self.varies, self.covariance.diagonal(), 1.0))

    def fit(self) -> LinearModel:
        """Solve least squares, using the minimum-norm standardised slopes if rank-deficient."""
        inv_scale = self.varies / self.scale
        correlation = self.covariance * np.outer(inv_scale, inv_scale)
        weights = np.linalg.lstsq(
            correlation[:-1, :-1], correlation[:-1, -1], _RANK_TOLERANCE
        )[0]
        slopes = weights * inv_scale[:-1] * self.scale[-1]
        intercept = float(self.mean[-1] - slopes @ self.mean[:-1])
        return LinearModel(
            intercept, dict(zip(FEATURES, slopes.tolist(), strict=True)), self.n
        )


def _moment_aggregates() -> list[Column]:
    # Sort each pair so symmetric matrix entries share an aggregate that is computed only once.
    covariances = (covar_pop(*sorted(pair)) for pair in product(_VARIABLES, repeat=2))
    return [
        count("*").alias("n"),
        array(*map(avg, _VARIABLES)).alias("mean"),
        array(*covariances).alias("covariance"),
        array(*map(F.min, _VARIABLES)).alias("low"),
        array(*map(F.max, _VARIABLES)).alias("high"),
    ]


def compute_moments(examples: DataFrame) -> Moments | None:
    """Compute the moments of all examples, or return ``None`` for empty input."""
    row = examples.agg(*_moment_aggregates()).first()
    return Moments.from_row(row) if row.n else None


def compute_moments_by_group(
    examples: DataFrame, group_col: str
) -> dict[int | str, Moments]:
    """Collect moments per group, sorted by key. Use low-cardinality keys like fold or month."""
    rows = examples.groupBy(group_col).agg(*_moment_aggregates()).collect()
    return {
        row[group_col]: Moments.from_row(row)
        for row in sorted(rows, key=lambda row: row[group_col])
    }


def fit_linear(
    examples: DataFrame, *, summary: Moments | None = None
) -> LinearModel | None:
    """Regress price on all features, with an intercept and no regularisation.

    As in all ``fit_*`` functions, pass precomputed moments as ``summary`` to skip computing them.
    """
    summary = summary or compute_moments(examples)
    return summary.fit() if summary else None
