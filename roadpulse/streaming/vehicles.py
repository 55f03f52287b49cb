"""Live per-vehicle views over a stream of cleaned pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, struct, when

from roadpulse.functions.numbers import is_finite
from roadpulse.operators.cleaning import has_vehicle_id, filter_valid_coordinates
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.tracks import TRIP_GAP_SECONDS
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.keyed import KeyedTable
from roadpulse.streaming.clock import ShiftedEventClock
from roadpulse.streaming.runner import EndOfInput

SESSION_SCHEMA = "vehicle_id string, session_start timestamp, last_ping timestamp, pings bigint, avg_speed double"


def sessions(
    pings: DataFrame,
    end: EndOfInput,
    lateness_seconds: int,
    gap_seconds: int = TRIP_GAP_SECONDS,
) -> DataFrame:
    """Return one row per closed session of a vehicle's pings at most ``gap_seconds`` apart, for append mode."""
    clock = ShiftedEventClock(lateness_seconds, end=end)
    vehicle_sessions = (
        clock.watermarked(pings.filter(has_vehicle_id()))
        .groupBy("vehicle_id", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_ping"),
            count("*").alias("pings"),
            avg(when(is_finite("speed"), col("speed"))).alias("avg_speed"),
        )
        .drop("session_window")
    )
    return clock.restored(vehicle_sessions, "session_start", "last_ping")


def get_latest_pings(pings: DataFrame) -> DataFrame:
    """Return each vehicle's latest ping with valid coordinates, for update mode.

    A late-arriving ping never overwrites a newer one.
    """
    latest_ping = F.max(
        struct("event_time", "received_at", "latitude", "longitude", "speed")
    )
    valid_pings = filter_valid_coordinates(pings).filter(has_vehicle_id())
    return (
        valid_pings.groupBy("vehicle_id")
        .agg(latest_ping.alias("ping"))
        .select("vehicle_id", "ping.*")
        .drop("received_at")
    )


class VehiclePositions(KeyedTable):
    """Map-matches and upserts the output of ``get_latest_pings``. Only one ping per vehicle is matched per batch."""

    def __init__(self, spark: SparkSession, path: str, road_index: RoadIndex) -> None:
        reading_schema = "vehicle_id string, event_time timestamp, latitude double, longitude double, speed float"
        super().__init__(
            spark, path, f"{reading_schema}, segment_id string", ["vehicle_id"]
        )
        self.roads = road_index

    def write_epoch(self, latest_pings: DataFrame, epoch: Epoch) -> None:
        self.upsert(self.roads.match(latest_pings), epoch.label)
