"""Helpers to avoid repeated evaluation of column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def compute_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, however often it is used.

    Catalyst inlines a projected expression into every filter that references it and pushes that
    filter ahead of cheaper ones. Generator output is not inlined.
    """
    return explode(array(expr))
