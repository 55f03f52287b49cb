"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so downstream filters do not recompute it.

    Spark pushes a filter down by inlining its column expressions, but cannot do so for a generator's output.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
