"""Floating-point expressions that handle NaN, infinities and rounding ties correctly."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and both infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``. Null maps to ``low`` and NaN to ``high``."""
    return least(greatest(value, lit(low)), lit(high))


def round_to_hundredths(value: Column) -> Column:
    """Round the binary floating-point value to two decimal places, with ties to even.

    ``round`` and ``bround`` use the shortest decimal representation, so they can round values
    very close to a tie in the wrong direction.
    """
    return rint(value.cast("double") * 100) / 100


def safe_divide(value: Column, denominator: Column) -> Column:
    """Return ``value / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(value, denominator))


def weighted_mean(value: str, weight: str) -> Column:
    """Return an aggregate for the weighted mean in double precision, which is null if the weights sum to 0."""
    return try_divide(F.sum(col(value).cast("double") * col(weight)), F.sum(weight))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows that match the condition."""
    return count_if(condition) / count("*")
