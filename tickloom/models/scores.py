"""Regression metrics for price predictions, as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from tickloom.models.features import LABEL


def mse(prediction_col: str = "predicted") -> Column:
    """Return the mean squared error."""
    error = col(LABEL) - col(prediction_col)
    return avg(error * error).alias("mse")


def rmse(prediction_col: str = "predicted") -> Column:
    """Return the root mean squared error, in USD."""
    return sqrt(mse(prediction_col)).alias("rmse")


def mae(prediction_col: str = "predicted") -> Column:
    """Return the mean absolute error, in USD."""
    return avg(F.abs(col(LABEL) - col(prediction_col))).alias("mae")


def varies(column: str) -> Column:
    """Return whether a column has more than one distinct value.

    Compares min and max because rounding can give a constant column a nonzero variance.
    """
    return F.min(column) < F.max(column)


def _r2_score(reference_col: str, prediction_col: str) -> Column:
    return when(
        varies(reference_col),
        1 - try_divide(mse(prediction_col), var_pop(reference_col)),
    )


def r2(prediction_col: str = "predicted") -> Column:
    """Return R-squared, the fraction of price variance explained, or null for constant prices."""
    return _r2_score(LABEL, prediction_col).alias("r2")


def r2_swapped(prediction_col: str = "predicted") -> Column:
    """Return R-squared computed against the variance of the predictions instead of the labels.

    This penalizes models that predict close to the mean more heavily, and is comparable with
    scores published in that form.
    """
    return _r2_score(prediction_col, prediction_col).alias("r2_swapped")
