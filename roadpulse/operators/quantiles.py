"""Exact quantiles per group, without collecting a whole group in one task as Spark's ``percentile`` does."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, log1p, signum, when

from roadpulse.operators.ordered import cumulative_frame

# Bins are about 1.6% wide, so a few hundred cover every realistic speed or duration.
_BINS_PER_LOG_UNIT = 64


def value_bin(value: Column | str) -> Column:
    """Return a log-scale bin number that is monotonically non-decreasing in the value."""
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of a finite value per group, using linear interpolation.

    A histogram identifies the bins containing the target ranks, and only those bins are sorted. The input is
    read twice, so materialise it if it is expensive to compute. Keys must not be null.
    """
    binned = df.select(*keys, value.cast("double").alias("value")).withColumn(
        "bin", value_bin("value")
    )
    target_ranks = {
        name: (col("value_count") - 1) * probability
        for name, probability in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        """Check whether the zero-based rank falls in ``[upto - count, upto)``."""
        return (col("upto") - col("count") <= rank) & (rank < col("upto"))

    bin_window = Window.partitionBy(*keys).orderBy("bin")
    target_bins = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumns(
            {
                "upto": F.sum("count").over(cumulative_frame(bin_window)),
                "value_count": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
        .filter(
            greatest(
                *(
                    contains_rank(round_func(rank))
                    for rank in target_ranks.values()
                    for round_func in (floor, ceil)
                )
            )
        )
        .select(
            *keys, "bin", "value_count", (col("upto") - col("count")).alias("below")
        )
    )
    value_window = Window.partitionBy(*keys, "bin").orderBy("value")
    ranked = (
        binned.groupBy(*keys, "bin", "value")
        .count()
        .join(target_bins, [*keys, "bin"])
        .withColumn(
            "upto", col("below") + F.sum("count").over(cumulative_frame(value_window))
        )
    )

    def interpolate_quantile(rank: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(round_func(rank)), col("value")))
            for round_func in (floor, ceil)
        )
        return low + (high - low) * (rank - floor(rank))

    return ranked.groupBy(*keys, "value_count").agg(
        *(interpolate_quantile(rank).alias(name) for name, rank in target_ranks.items())
    )
