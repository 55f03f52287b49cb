"""Features available at prediction time: rolling speed aggregates and baseline speeds by segment and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    hour,
    log,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from roadpulse.functions.numbers import clamp
from roadpulse.functions.status import PLAUSIBLE_SPEED_UPPER_BOUND
from roadpulse.functions.times import DAY, MINUTE, timestamp_literal
from roadpulse.operators.ordered import with_rolling_aggregates
from roadpulse.session import materialise_and_measure

SPEED_FEATURES = (
    "speed",
    "usual_speed",
    "mean_of_2_minutes",
    "best_of_2_minutes",
    "mean_of_10_minutes",
    "best_of_10_minutes",
)

# Shrinkage prior: an hour or segment effect estimated from this many windows gets half weight.
_PRIOR_WINDOWS = 10
_SATURDAY = 5


def time_of_day(time_col: str) -> dict[str, Column]:
    return {"hour_of_day": hour(time_col), "is_weekend": weekday(time_col) >= _SATURDAY}


def with_usual_speed(windows: DataFrame, train_before: datetime | str) -> DataFrame:
    """Add ``speed``, clamped to a plausible range, and ``usual_speed``, a baseline fitted before ``train_before``.

    The baseline is the network-wide speed for that hour and day type (weekday or weekend), multiplied by a
    per-segment factor. The factor excludes the window's own date to avoid target leakage, which would
    make a model overweight the baseline and generalise poorly to unseen days.
    """
    is_training = col("window_start") < timestamp_literal(train_before)
    df, global_log_mean = materialise_and_measure(
        windows.withColumns(
            {
                "speed": clamp("avg_speed", 1.0, PLAUSIBLE_SPEED_UPPER_BOUND),
                **time_of_day("window_start"),
                "date": to_date("window_start"),
            }
        ),
        avg(when(is_training, log("speed"))),
    )
    global_log_mean = global_log_mean or 0.0
    hour_effects = (
        df.filter(is_training)
        .groupBy("hour_of_day", "is_weekend")
        .agg(
            (
                F.sum(log("speed") - global_log_mean) / (count("*") + _PRIOR_WINDOWS)
            ).alias("hour_effect")
        )
    )
    df = df.join(hour_effects, ["hour_of_day", "is_weekend"], "left")
    network_log_speed = global_log_mean + zeroifnull("hour_effect")

    residual = when(is_training, log("speed") - network_log_speed)
    by_segment = Window.partitionBy("segment_id")
    other_days_sum, other_days_count = (
        F.sum(name).over(by_segment) - col(name) for name in ("total", "count")
    )
    segment_effects = (
        df.groupBy("segment_id", "date")
        .agg(zeroifnull(F.sum(residual)).alias("total"), count(residual).alias("count"))
        .select(
            "segment_id",
            "date",
            (other_days_sum / (other_days_count + _PRIOR_WINDOWS)).alias("road_effect"),
        )
    )
    usual_speed = exp(network_log_speed + col("road_effect")).alias("usual_speed")
    return df.join(segment_effects, ["segment_id", "date"]).select(
        *windows.columns, "speed", usual_speed
    )


def with_recent_speeds(windows: DataFrame) -> DataFrame:
    """Add trailing 2- and 10-minute ``speed`` aggregates per segment, with no lookahead."""
    aggregates = {
        "mean_of_2_minutes": (avg("speed"), 2 * MINUTE),
        "best_of_2_minutes": (F.max("speed"), 2 * MINUTE),
        "mean_of_10_minutes": (avg("speed"), 10 * MINUTE),
        "best_of_10_minutes": (F.max("speed"), 10 * MINUTE),
        "windows_in_10_minutes": (count("*"), 10 * MINUTE),
    }
    return with_rolling_aggregates(
        windows, ["segment_id"], "window_start", aggregates, DAY
    )
