"""Numeric validation and integer arithmetic not covered by Spark's built-in functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Possessive quantifiers keep the match linear on very long runs of digits.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def is_decimal_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal (optional sign and exponent) that fits a 32-bit float.

    Surrounding spaces are allowed. A plain cast also accepts ``NaN``, ``1.5f`` and ``0x1p3``.
    """
    return text.isNotNull() & text.rlike(_DECIMAL) & is_finite(text.try_cast("float"))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact even beyond double precision."""
    divisor_col = lit(divisor)
    has_negative_remainder = call_function("mod", value, divisor_col) < 0
    return call_function("div", value, divisor_col) - has_negative_remainder.cast(
        "long"
    )
