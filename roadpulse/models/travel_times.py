"""Predict a vehicle's travel time from entering one segment to reaching the next."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
    zeroifnull,
)

from roadpulse.functions.numbers import clamp
from roadpulse.functions.status import PLAUSIBLE_SPEED_UPPER_BOUND
from roadpulse.functions.times import DAY, MINUTE, timestamp_literal
from roadpulse.models.fitting import fit_linear
from roadpulse.operators import tracks
from roadpulse.operators.matching import RoadIndex
from roadpulse.session import materialise

# Added before the log transform so that sub-second travel times do not dominate the fit.
_OFFSET_SECONDS = 5.0
# Shrinkage prior: a segment effect estimated from this many passages gets half weight.
_PRIOR_PASSAGES = 4
_ENTRY_COLUMNS = ("speed", "distance_km", "gap_seconds", "is_jump")


def predict_travel_times(
    points: DataFrame, road_index: RoadIndex, train_before: datetime | str
) -> DataFrame:
    """Predict the travel time of each passage from ``train_before`` onwards, using features available at entry.

    A linear regression predicts log travel time from the entry point and the preceding step. The prediction
    is then adjusted by each segment's median residual, which targets the median travel time to minimise
    absolute error.
    """
    passages = tracks.passages(
        materialise(tracks.with_step_metrics(points).drop("step_km")), road_index
    )
    examples = materialise(
        passages.filter(col("travel_seconds").isNotNull()).select(
            "vehicle_id",
            "entered_at",
            "segment_id",
            "travel_seconds",
            *(f"entry.{name}" for name in _ENTRY_COLUMNS),
        )
    )
    is_training = col("entered_at") < timestamp_literal(train_before)
    train_df = examples.filter(is_training)
    log_time = log(col("travel_seconds") + _OFFSET_SECONDS)
    in_trip = coalesce(col("gap_seconds") <= tracks.TRIP_GAP_SECONDS, lit(False))
    features = [
        log(
            clamp("speed", tracks.STOP_SPEED_THRESHOLD_KMH, PLAUSIBLE_SPEED_UPPER_BOUND)
        ),
        (col("speed") < tracks.STOP_SPEED_THRESHOLD_KMH).cast("double"),
        col("distance_km"),
        in_trip.cast("double"),
        when(in_trip, log1p("gap_seconds")).otherwise(0.0),
        col("is_jump").cast("double"),
    ]
    log_prediction = fit_linear(
        train_df, features, log_time, untrained=lit(math.log(MINUTE + _OFFSET_SECONDS))
    )

    median_residual = percentile_approx(log_time - log_prediction, 0.5, 1000)
    global_bias = train_df.agg(median_residual).first()[0] or 0.0
    weight = count("*") / (count("*") + _PRIOR_PASSAGES)
    segment_effects = train_df.groupBy("segment_id").agg(
        ((median_residual - global_bias) * weight).alias("road_effect")
    )
    predicted_seconds = (
        exp(log_prediction + global_bias + zeroifnull("road_effect")) - _OFFSET_SECONDS
    )
    return (
        examples.filter(~is_training)
        .join(segment_effects, "segment_id", "left")
        .withColumn("predicted_seconds", clamp(predicted_seconds, 0.1, DAY))
        .select(
            "vehicle_id",
            "entered_at",
            "segment_id",
            "travel_seconds",
            "predicted_seconds",
        )
    )
