"""A Spark ML regression tree trained on a histogram of the examples.

Spark ML splits only at bin boundaries, but scans its input once per tree level. Examples that
share a bin for every feature always reach the same leaf, and the best split depends only on their
count and mean price. They are therefore pre-aggregated into one weighted cell, which produces the
same tree with three scans of the examples instead of thirty.
"""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tickloom.functions.numbers import floor_div
from tickloom.models.features import FEATURES, LABEL
from tickloom.models.linear import Moments, compute_moments
from tickloom.workspace import materialize

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30
# Default number of bins per feature.
BINS = 128
# Bin edges are chosen on a grid with this many steps per bin.
_GRID_STEPS_PER_BIN = 400

_BIN_COLUMNS = [f"_{name}_bin" for name in FEATURES]
_VECTOR = "_bins"


@dataclass(frozen=True)
class Histogram:
    """Examples grouped by feature bins into ``cells``, each with a ``weight`` and mean price."""

    cells: DataFrame
    binning: PipelineModel
    n_train: int
    price_range: tuple[float, float]
    bins: int

    def grow(self, max_depth: int = MAX_DEPTH) -> "TreeModel":
        """Fit a tree up to ``max_depth``, choosing splits that minimize the squared error."""
        # Spark ML finds splits from a sample unless the row count is at most maxBins squared.
        max_cells = min(self.n_train, self.bins ** len(FEATURES))
        regressor = DecisionTreeRegressor(
            featuresCol=_VECTOR,
            labelCol=LABEL,
            weightCol="weight",
            predictionCol="_leaf_mean",
            maxDepth=max_depth,
            maxBins=max(self.bins, math.isqrt(max_cells)) + 1,
            seed=0,
        )
        return TreeModel(
            self.binning, regressor.fit(self.cells), self.n_train, self.price_range
        )


@dataclass(frozen=True)
class TreeModel:
    """Predicts the mean training price of the leaf that a row falls into."""

    binning: PipelineModel
    tree: DecisionTreeRegressionModel
    n_train: int
    price_range: tuple[float, float]

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add each row's leaf mean, clamped to the training range in case of rounding error."""
        min_price, max_price = map(lit, self.price_range)
        return self.tree.transform(self.binning.transform(df)).select(
            *df.columns,
            least(greatest("_leaf_mean", min_price), max_price).alias(output_col),
        )


def build_histogram(
    examples: DataFrame, bins: int = BINS, summary: Moments | None = None
) -> Histogram | None:
    """Bin each feature by quantile and aggregate the examples. Return ``None`` for empty input."""
    if bins < 2:
        raise ValueError("a tree needs at least two bins per feature")
    summary = summary or compute_moments(examples)
    if summary is None:
        return None
    edges = _bin_edges(examples, summary, bins)
    bucketizer = Bucketizer(
        inputCols=list(FEATURES),
        outputCols=_BIN_COLUMNS,
        splitsArray=[[-math.inf, *feature_edges, math.inf] for feature_edges in edges],
    )
    assembler = VectorAssembler(inputCols=_BIN_COLUMNS, outputCol=_VECTOR)
    cells = materialize(
        bucketizer.transform(examples)
        .groupBy(*(col(name).alias(name, metadata={}) for name in _BIN_COLUMNS))
        .agg(count("*").alias("weight"), avg(LABEL).alias(LABEL))
        .sortWithinPartitions(_BIN_COLUMNS)
    )
    price_range = float(summary.low[-1]), float(summary.high[-1])
    binning = PipelineModel([bucketizer, assembler])
    return Histogram(assembler.transform(cells), binning, summary.n, price_range, bins)


def _bin_edges(examples: DataFrame, summary: Moments, bins: int) -> list[list[float]]:
    """Return the lower edges of up to ``bins`` roughly equal-frequency bins for each feature.

    Quantiles come from counts on a fixed grid, because a quantile sketch depends on task
    completion order and would make the tree nondeterministic. The grid is roughly logarithmic so
    that an outlier cannot compress the other values into a few steps.
    """

    def to_grid(name: str, low: float, high: float) -> Column:
        step_size = (math.asinh(high) - math.asinh(low)) / (
            bins * _GRID_STEPS_PER_BIN
        ) or 1.0
        step = floor((asinh(name) - math.asinh(low)) / step_size)
        return struct(
            lit(name).alias("name"), step.alias("step"), col(name).alias("value")
        )

    n_preceding = F.sum("n").over(Window.partitionBy("name").orderBy("step")) - col("n")
    edges = (
        examples.select(
            inline(array(*map(to_grid, FEATURES, summary.low, summary.high)))
        )
        .groupBy("name", "step")
        .agg(count("*").alias("n"), F.min("value").alias("low"))
        .withColumn("earlier", n_preceding)
        .groupBy("name", floor_div(col("earlier") * bins, summary.n))
        .agg(F.min("low").alias("low"))
        .collect()
    )
    return [
        sorted(edge.low for edge in edges if edge.name == name) for name in FEATURES
    ]


def fit_tree(
    examples: DataFrame,
    max_depth: int = MAX_DEPTH,
    bins: int = BINS,
    *,
    summary: Moments | None = None,
) -> TreeModel | None:
    """Fit one regression tree on all examples.

    The tree splits each feature only between its ``bins`` quantiles. More bins give a finer tree
    with more leaves, which takes longer to train.
    """
    histogram = build_histogram(examples, bins, summary)
    return histogram.grow(max_depth) if histogram else None
