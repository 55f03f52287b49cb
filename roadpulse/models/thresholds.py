"""Learn per-district speed thresholds between congested, slow and clear traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from roadpulse.functions.status import is_plausible, coalesce_unknown
from roadpulse.operators.ordered import SLICE_COLUMN, with_row_index
from roadpulse.operators.quantiles import value_bin
from roadpulse.session import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_BIN_SPLITS = 256
_THRESHOLDS_SCHEMA = "district string, windows bigint, slow_above double, clear_above double, squared_error double"


def learn_thresholds(windows: DataFrame, segments: DataFrame) -> DataFrame:
    """Find the two thresholds per district that minimise the within-class squared error of its plausible speeds.

    Spark aggregates each district into at most 512 bins, combining equal-width splits with quantile splits of the
    distinct speeds. Every pair of bin edges is then evaluated. The reported error is exact for the chosen thresholds.
    """
    speed_counts = materialise(
        windows.where(is_plausible(col("avg_speed")))
        .join(segments, "segment_id")
        .groupBy(
            coalesce_unknown("district").alias("district"),
            col("avg_speed").cast("double").alias("speed"),
        )
        .count()
    )
    district_stats = speed_counts.groupBy("district").agg(
        count("*").alias("distinct"),
        F.min("speed").alias("lowest"),
        F.max("speed").alias("highest"),
    )
    shifted_speed = col("speed") - col("lowest")
    width_bin = floor(
        shifted_speed / (col("highest") - col("lowest")) * _NUM_BIN_SPLITS
    )
    rank_bin = floor(col("rank") * _NUM_BIN_SPLITS / col("distinct"))
    bins = (
        with_row_index(
            speed_counts.withColumn(SLICE_COLUMN, value_bin("speed")),
            ["district"],
            ["speed"],
            "rank",
        )
        .join(district_stats.where(col("distinct") >= 3), "district")
        .groupBy("district", width_bin + rank_bin)
        .agg(
            F.max("speed").alias("top"),
            count("*").alias("speeds"),
            F.sum("count").alias("windows"),
            F.sum(col("count") * shifted_speed).alias("total"),
            F.sum(col("count") * shifted_speed * shifted_speed).alias("squares"),
        )
        .select("district", "top", "speeds", "windows", "total", "squares")
    )
    return bins.groupBy("district").applyInPandas(
        _find_best_thresholds, _THRESHOLDS_SCHEMA
    )


def _find_best_thresholds(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("top", ignore_index=True)
    cum_count = bins["windows"].to_numpy().cumsum()
    cum_sum = bins["total"].to_numpy().cumsum()
    low, high = np.triu_indices(len(bins) - 1, k=1)
    split_scores = (
        cum_sum[low] ** 2 / cum_count[low]
        + (cum_sum[high] - cum_sum[low]) ** 2 / (cum_count[high] - cum_count[low])
        + (cum_sum[-1] - cum_sum[high]) ** 2 / (cum_count[-1] - cum_count[high])
    )
    best_idx = split_scores.argmax()
    classes = (
        bins[: low[best_idx] + 1],
        bins[low[best_idx] + 1 : high[best_idx] + 1],
        bins[high[best_idx] + 1 :],
    )
    thresholds = {
        "district": bins["district"][0],
        "windows": cum_count[-1],
        "slow_above": bins["top"][low[best_idx]],
        "clear_above": bins["top"][high[best_idx]],
        "squared_error": sum(map(_squared_error, classes)),
    }
    return pd.DataFrame([thresholds])


def _squared_error(bins: pd.DataFrame) -> float:
    """Return the within-bin plus between-bin sum of squares, exactly 0 for a class with one distinct speed."""
    means = bins["total"] / bins["windows"]
    ss_within = (bins["squares"] - bins["total"] * means)[bins["speeds"] > 1].clip(
        lower=0
    )
    ss_between = (
        bins["windows"] * (means - bins["total"].sum() / bins["windows"].sum()) ** 2
    )
    return float(ss_within.sum() + ss_between.sum())
