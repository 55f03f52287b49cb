"""Per-vehicle movement analysis and aggregate traffic flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import routes, tracks
from roadpulse.plans.inputs import Inputs
from roadpulse.session import materialise


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's ordered track points with step distances, flagging implausible jumps.

    One row per vehicle and timestamp. A step with an implied speed of 150 km/h or more is flagged as a jump.
    """
    return tracks.with_step_metrics(Inputs(spark, data_dir).track_points)


def vehicle_trips(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = tracks.TRIP_GAP_SECONDS
) -> DataFrame:
    """Split each vehicle's track into trips and compute per-trip metrics.

    A gap longer than ``gap_seconds`` ends a trip. Trips are numbered from 1 for each vehicle.
    """
    return tracks.summarise_trips(Inputs(spark, data_dir).track_points, gap_seconds)


def vehicle_stops(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 60
) -> DataFrame:
    """Return the location and duration of each vehicle stop.

    A stop is a sequence of consecutive points below 3 km/h within one trip.
    """
    inputs = Inputs(spark, data_dir)
    return tracks.detect_stops(inputs.track_points, inputs.roads, min_seconds)


def segment_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into road passages, each with its travel time.

    One row per continuous visit to a road within a trip. Unmatched points are skipped and do not split a passage.
    """
    return Inputs(spark, data_dir).passages.drop("entry", "next_entry", "driven")


def segment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed graph of observed road-to-road transitions, with volumes and travel times.

    One row per link, with its median travel time and its share of the transitions out of its source road.
    """
    return tracks.with_outflow_share(
        materialise(tracks.compute_link_travel_times(Inputs(spark, data_dir).moves))
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin road, destination road and departure hour.

    A trip's origin and destination are its first and last matched points.
    """
    inputs = Inputs(spark, data_dir)
    return tracks.count_trips_by_origin_destination(inputs.track_points, inputs.roads)


def frequent_routes(
    spark: SparkSession, data_dir: str, *, min_vehicles: int = routes.MIN_VEHICLES
) -> DataFrame:
    """Find routes of three or more roads driven end to end by at least ``min_vehicles`` vehicles, with travel times.

    One row per maximal route (one not contained in a longer frequent route), with its road IDs joined by '>'.
    """
    return routes.mine_frequent_routes(Inputs(spark, data_dir).passages, min_vehicles)
