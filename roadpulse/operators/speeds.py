"""Speed profiles, trends and time series per segment. Inputs have one row per measured window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    hour,
    lit,
    regr_r2,
    regr_slope,
    sequence,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
)

from roadpulse.functions.numbers import safe_divide, fraction_where, weighted_mean
from roadpulse.functions.status import CONGESTED, classify
from roadpulse.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    period_offset_micros,
    add_seconds,
    seconds_between,
)
from roadpulse.operators.ordered import (
    with_time_slice,
    with_previous_row,
    with_rolling_aggregates,
)
from roadpulse.operators.quantiles import compute_exact_quantiles
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.session import materialise


def compute_weekly_profile(windows: DataFrame) -> DataFrame:
    """Compute each segment's mean speed, volume and congestion rate by weekday (Monday is 1) and hour."""
    return windows.groupBy(
        "segment_id",
        (weekday("window_start") + 1).alias("iso_weekday"),
        hour("window_start").alias("hour_of_day"),
    ).agg(
        count_distinct(to_date("window_start")).alias("days"),
        count("*").alias("windows"),
        weighted_mean("avg_speed", "vehicle_count").alias("typical_speed"),
        avg("vehicle_count").alias("mean_count"),
        fraction_where(col("status") == CONGESTED).alias("congested_share"),
    )


def usual_speeds(windows: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Compute the ping-weighted mean speed per segment and hour of day, from windows starting before ``cutoff``."""
    return (
        windows.filter(col("window_start") < timestamp_literal(cutoff))
        .groupBy("segment_id", hour("window_start").alias("hour_of_day"))
        .agg(weighted_mean("avg_speed", "vehicle_count").alias("usual_speed"))
    )


def compare_week_over_week(windows: DataFrame) -> DataFrame:
    """Compare each segment's weekly mean speed with that of the previous calendar week, if it has data."""
    weekly_speeds = windows.groupBy(
        "segment_id", trunc("window_start", "week").alias("week_start")
    ).agg(
        count("*").alias("windows"),
        weighted_mean("avg_speed", "vehicle_count").alias("avg_speed"),
    )
    previous_week = (
        Window.partitionBy("segment_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly_speeds.withColumn(
        "previous_speed", F.max("avg_speed").over(previous_week)
    )
    return with_previous.withColumn(
        "speed_ratio", safe_divide(col("avg_speed"), col("previous_speed"))
    )


def compute_reliability(windows: DataFrame) -> DataFrame:
    """Compute each segment's p15, median and free-flow (p85) speed, and the share of windows under half free flow."""
    speeds = materialise(windows.select("segment_id", "avg_speed"))
    probabilities = {"p15_speed": 0.15, "median_speed": 0.5, "free_flow_speed": 0.85}
    quantiles = compute_exact_quantiles(
        speeds, ["segment_id"], col("avg_speed"), probabilities
    )
    return (
        speeds.join(quantiles, "segment_id")
        .groupBy("segment_id", col("value_count").alias("windows"), *probabilities)
        .agg(
            fraction_where(col("avg_speed") < col("free_flow_speed") / 2).alias(
                "slowed_share"
            )
        )
    )


def detect_anomalies(
    windows: DataFrame, mad_threshold: float = 5.0, min_windows: int = 30
) -> DataFrame:
    """Return windows whose speed is an outlier for their segment and hour of day.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median.
    """
    keys = ["segment_id", "hour_of_day"]
    speeds = materialise(
        windows.select(
            "segment_id",
            "window_start",
            "avg_speed",
            hour("window_start").alias("hour_of_day"),
        )
    )
    medians = compute_exact_quantiles(
        speeds, keys, col("avg_speed"), {"usual_speed": 0.5}
    )
    with_median = materialise(
        speeds.join(
            medians.filter(col("value_count") >= min_windows).drop("value_count"), keys
        )
    )
    deviation = col("avg_speed") - col("usual_speed")
    return (
        with_median.join(
            compute_exact_quantiles(
                with_median, keys, F.abs(deviation), {"usual_spread": 0.5}
            ),
            keys,
        )
        .filter(
            (col("usual_spread") > 0)
            & (F.abs(deviation) > mad_threshold * col("usual_spread"))
        )
        .withColumn("direction", when(deviation < 0, "slower").otherwise("faster"))
        .select(
            "segment_id",
            "window_start",
            "avg_speed",
            "usual_speed",
            "usual_spread",
            "direction",
        )
    )


def regress_speed_on_volume(windows: DataFrame, min_windows: int = 10) -> DataFrame:
    """Fit a least-squares linear regression of speed on ping count for each segment."""
    speed = col("avg_speed").cast("double")
    volume = col("vehicle_count").cast("double")
    stats = windows.groupBy("segment_id").agg(
        count("*").alias("windows"),
        (F.min(volume) < F.max(volume)).alias("volume_varies"),
        (F.min(speed) < F.max(speed)).alias("speed_varies"),
        avg(speed).alias("mean_speed"),
        avg(volume).alias("mean_volume"),
        regr_slope(speed, volume).alias("slope"),
        regr_r2(speed, volume).alias("r_squared"),
    )
    slope = when(col("speed_varies"), col("slope")).otherwise(0.0)
    return stats.filter((col("windows") >= min_windows) & col("volume_varies")).select(
        "segment_id",
        "windows",
        slope.alias("slope"),
        (col("mean_speed") - slope * col("mean_volume")).alias("intercept"),
        when(col("speed_varies"), col("r_squared")).alias("r_squared"),
    )


def compute_rolling_speed(
    windows: DataFrame,
    span_seconds: int = 15 * MINUTE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the weighted mean speed and its status over the trailing ``span_seconds`` for each window."""
    aggregates = {
        "span_windows": count("*"),
        "speed_sum": F.sum(col("avg_speed").cast("double") * col("vehicle_count")),
        "pings": F.sum("vehicle_count"),
    }
    rolling_specs = {
        name: (aggregate, span_seconds) for name, aggregate in aggregates.items()
    }
    speed = col("speed_sum") / col("pings")
    return with_rolling_aggregates(
        windows, ["segment_id"], "window_start", rolling_specs, DAY
    ).select(
        "segment_id",
        "window_start",
        "avg_speed",
        "span_windows",
        speed.alias("rolling_speed"),
        classify(speed, rules).alias("rolling_status"),
    )


def interpolate_gaps(
    windows: DataFrame,
    max_gap_seconds: int = 5 * MINUTE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the speed series of windows aligned to the slide interval, linearly interpolating short gaps."""
    aligned = windows.filter(
        period_offset_micros("window_start", rules.slide_seconds) == 0
    ).select(
        "segment_id", "window_start", col("avg_speed").cast("double").alias("avg_speed")
    )
    lagged = with_previous_row(
        with_time_slice(aligned, "window_start", DAY),
        ["segment_id"],
        "window_start",
        ["avg_speed"],
    )
    gap = seconds_between("previous.window_start", "window_start").cast("long")
    max_offset = when(gap <= max_gap_seconds, gap - rules.slide_seconds).otherwise(0)
    offset = col("seconds_back")
    speed = col("avg_speed")
    offsets = sequence(lit(0), max_offset, lit(rules.slide_seconds))
    interpolated = speed + (col("previous.avg_speed") - speed) * offset / gap
    return lagged.withColumn("seconds_back", explode(offsets)).select(
        "segment_id",
        add_seconds("window_start", -offset).alias("window_start"),
        when(offset > 0, interpolated).otherwise(speed).alias("avg_speed"),
        (offset > 0).alias("filled"),
    )
