"""Road status and speed statistics from stored pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import quality, sketches, windows
from roadpulse.plans.inputs import Inputs
from roadpulse.rules import DEFAULT_RULES, StatusRules


def segment_window_status(
    spark: SparkSession, data_dir: str, *, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute speed, volume and congestion status per road and sliding window.

    Returns one row per road and window with pings. By default, windows are one minute long and slide every 30
    seconds, so each ping falls into two windows.
    """
    return windows.compute_window_status(
        Inputs(spark, data_dir, rules).matched_pings, rules
    )


def plausible_speed_status(
    spark: SparkSession, data_dir: str, *, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute road status with implausible speeds filtered out, alongside the unfiltered status.

    Parked vehicles and faulty sensors can cause false jams or mask real ones. Speeds that are <= 0, >= 150 or NaN
    are counted as rejected.
    """
    return windows.compute_plausible_window_status(
        Inputs(spark, data_dir, rules).matched_pings, rules
    )


def distinct_vehicle_status(
    spark: SparkSession, data_dir: str, *, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute road status per one-minute tumbling window, counting each vehicle once.

    This prevents trackers that report every few seconds from dominating the result.
    """
    return windows.compute_distinct_vehicle_status(
        Inputs(spark, data_dir, rules).matched_pings, rules
    )


def speed_heat_map(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Build an hourly heat map of speed and volume, including areas not covered by the segment table.

    Returns one row per hour and grid cell with plausible speeds. Cells are indexed from the equator and the prime
    meridian.
    """
    return windows.build_heat_map(Inputs(spark, data_dir).clean_pings, cells_per_degree)


def published_status_at_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each matched ping to its road's last published status, and report that status's age.

    The join is point-in-time correct: rows stored after the ping are never used.
    """
    inputs = Inputs(spark, data_dir)
    pings = inputs.matched_pings.select(
        "vehicle_id", "event_time", "speed", "segment_id"
    )
    return quality.with_published_status(pings, inputs.history)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per road and hour, per road, per district and overall.

    ``level`` identifies the aggregation level. Ping counts are exact; vehicle counts are within about 1-2%.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_distinct_vehicles(inputs.matched_pings, inputs.segments)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds per road and day.

    Only plausible speeds are included. The relative rank error is at most 0.001.
    """
    return sketches.estimate_speed_percentiles(Inputs(spark, data_dir).matched_pings)
