"""Machine learning plans. Predictive models train on data before ``train_before`` and score the remaining data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models import (
    forecasts,
    incidents,
    profiles,
    road_courses,
    thresholds,
    travel_times,
)
from roadpulse.plans.inputs import Inputs

HELD_OUT_MONTH = "2024-12-01"
HELD_OUT_DAY = "2025-01-01"


def speed_forecast(
    spark: SparkSession, data_dir: str, *, train_before: str = HELD_OUT_MONTH
) -> DataFrame:
    """Forecast each road's speed five minutes ahead.

    Returns one row per held-out window that has a window five minutes later, with the actual speed for evaluation.
    """
    return forecasts.forecast_speed(
        Inputs(spark, data_dir).measured_windows, train_before
    )


def congestion_onset_risk(
    spark: SparkSession, data_dir: str, *, train_before: str = HELD_OUT_MONTH
) -> DataFrame:
    """Predict the probability that an uncongested road will be congested in two minutes.

    Returns one row per held-out clear or slow window that has a window two minutes later, with the actual outcome.
    """
    return forecasts.predict_congestion_onset(
        Inputs(spark, data_dir).measured_windows, train_before
    )


def incident_detection(
    spark: SparkSession, data_dir: str, *, train_before: str = HELD_OUT_MONTH
) -> DataFrame:
    """Classify jams as sudden incidents (such as crashes and closures) or recurring congestion.

    Returns one row per held-out jam, with the incident probability and the underlying features. Only jams that
    are unlikely for their road and hour are classified as incidents.
    """
    inputs = Inputs(spark, data_dir)
    return incidents.detect_incidents(
        inputs.latest_windows, inputs.segments, train_before
    )


def travel_time_model(
    spark: SparkSession, data_dir: str, *, train_before: str = HELD_OUT_DAY
) -> DataFrame:
    """Return each vehicle's predicted and actual travel time from entering a road to reaching the next.

    Returns one row per held-out passage that leads to another road. Features use no data after the entry time.
    """
    inputs = Inputs(spark, data_dir)
    return travel_times.predict_travel_times(
        inputs.track_points, inputs.roads, train_before
    )


def learned_map_matcher(
    spark: SparkSession, data_dir: str, *, train_before: str = HELD_OUT_DAY
) -> DataFrame:
    """Match pings using road geometry learned from labelled pings, with the nearest road as a baseline.

    Returns one row per held-out clean ping. Its label is included for evaluation but never used for prediction.
    """
    inputs = Inputs(spark, data_dir)
    pings = inputs.clean_pings.select(
        "vehicle_id", "event_time", "latitude", "longitude", "segment_id_actual"
    )
    return road_courses.predict_segments(
        pings, inputs.segments, inputs.roads, train_before
    )


def segment_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster roads by daily speed profile, such as morning jams, evening jams or free flow.

    Returns one row per road with enough windows, with its cluster and relative speed in four periods of the day.
    """
    return profiles.cluster_profiles(
        profiles.daily_profiles(Inputs(spark, data_dir).measured_windows), clusters
    )


def learned_status_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the two speed thresholds that separate congested, slow and clear in each district.

    Returns one row per district. The thresholds can replace the defaults in ``StatusRules``.
    """
    inputs = Inputs(spark, data_dir)
    return thresholds.learn_thresholds(inputs.latest_windows, inputs.segments)
