"""Derive vehicle tracks, trips, stops, segment passages and traffic flows from pings.

Many trackers share a default id, so the data can be heavily skewed on ``vehicle_id``. Everything
here is therefore built on the time-sliced operations in ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    lit,
    struct,
    when,
)

from roadpulse.functions.geo import distance_km
from roadpulse.functions.numbers import is_finite
from roadpulse.functions.status import PLAUSIBLE_SPEED_UPPER_BOUND
from roadpulse.functions.times import HOUR, MINUTE, seconds_between
from roadpulse.operators.cleaning import has_vehicle_id, filter_valid_coordinates
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.ordered import (
    SLICE_COLUMN,
    collapse_runs,
    running_count_if,
    with_time_slice,
    with_previous_row,
    with_session_number,
    with_session_position,
)
from roadpulse.operators.quantiles import compute_exact_quantiles
from roadpulse.session import materialise

TRIP_GAP_SECONDS = 5 * MINUTE
STOP_SPEED_THRESHOLD_KMH = 3.0
TRIP_KEY = ("vehicle_id", "trip_no")


def track_points(pings: DataFrame) -> DataFrame:
    """Keep clean pings with an id, valid coordinates and a finite speed, deduplicated by vehicle and event time."""
    return (
        filter_valid_coordinates(pings)
        .filter(has_vehicle_id() & is_finite("speed"))
        .groupBy("vehicle_id", "event_time")
        .agg(F.min(struct("latitude", "longitude", "speed")).alias("reading"))
        .select("vehicle_id", "event_time", "reading.*")
    )


def with_step_metrics(
    points: DataFrame, slice_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Add the time and distance from the vehicle's previous point, and flag implausibly fast steps as jumps."""
    lagged = with_previous_row(
        with_time_slice(points, "event_time", slice_seconds),
        ["vehicle_id"],
        "event_time",
        ["latitude", "longitude"],
    )
    step_km = distance_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    steps = lagged.select(
        *points.columns,
        seconds_between("previous.event_time", "event_time").alias("gap_seconds"),
        when(col("previous").isNotNull(), step_km).alias("step_km"),
    )
    return steps.withColumn("is_jump", is_jump(col("step_km"), col("gap_seconds")))


def is_jump(km: Column, seconds: Column) -> Column:
    """Check whether a step implies an implausibly high speed. False if either input is null."""
    return (km / seconds * HOUR >= PLAUSIBLE_SPEED_UPPER_BOUND).eqNullSafe(True)


def summarise_trips(
    points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Aggregate points into one row per trip. Jumps are counted but excluded from the distance."""
    same_trip = coalesce(col("gap_seconds") <= gap_seconds, lit(False))
    # A slice of ``gap_seconds`` cannot span two trips, so it can be pre-aggregated before trips are numbered.
    slice_totals = (
        with_time_slice(
            with_step_metrics(points, gap_seconds), "event_time", gap_seconds
        )
        .groupBy("vehicle_id", SLICE_COLUMN)
        .agg(
            bool_or(~same_trip).alias("starts_trip"),
            F.min("event_time").alias("trip_start"),
            F.max("event_time").alias("trip_end"),
            count("*").alias("points"),
            count_if(same_trip & col("is_jump")).alias("jumps"),
            F.sum(
                when(same_trip & ~col("is_jump"), col("step_km")).otherwise(0.0)
            ).alias("distance_km"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    trip_no = running_count_if(
        col("starts_trip"), Window.partitionBy("vehicle_id").orderBy(SLICE_COLUMN)
    ).cast("int")
    return (
        slice_totals.withColumn("trip_no", trip_no)
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            *(
                F.sum(column).alias(column)
                for column in ("points", "jumps", "distance_km")
            ),
            (F.sum("speed_sum") / F.sum("points")).alias("avg_speed"),
        )
    )


def with_trip_number(
    points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Sessionise points into trips, adding ``trip_no`` and the ``slice`` that downstream ordered operations need."""
    sliced = with_time_slice(points, "event_time", gap_seconds)
    return with_session_number(
        sliced, ["vehicle_id"], "event_time", gap_seconds, "trip_no"
    )


def with_trip_position(
    points: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Add ``trip_no``, the ``trip_points`` count, and each point's zero-based ``position`` within its trip."""
    sliced = with_time_slice(points, "event_time", gap_seconds)
    return with_session_position(
        sliced,
        ["vehicle_id"],
        "event_time",
        gap_seconds,
        "trip_no",
        "position",
        "trip_points",
    ).drop(SLICE_COLUMN)


def detect_stops(
    points: DataFrame, road_index: RoadIndex, min_seconds: int = MINUTE
) -> DataFrame:
    """Detect vehicle stops and their durations, matching each stop to a segment by its first point."""
    is_stationary = (col("speed") >= 0) & (col("speed") < STOP_SPEED_THRESHOLD_KMH)
    flagged = with_trip_number(points).withColumn("standing", is_stationary)
    runs = collapse_runs(
        flagged, TRIP_KEY, "event_time", "standing", ["latitude", "longitude"]
    )
    stops = runs.filter("standing").select(
        "vehicle_id",
        col("first.event_time").alias("stop_start"),
        col("last.event_time").alias("stop_end"),
        seconds_between("first.event_time", "last.event_time").alias("stop_seconds"),
        col("row_count").alias("points"),
        "first.latitude",
        "first.longitude",
    )
    return road_index.match(stops.filter(col("stop_seconds") >= min_seconds)).drop(
        "latitude", "longitude", "distance_km"
    )


def passages(points: DataFrame, road_index: RoadIndex) -> DataFrame:
    """Collapse a trip's consecutive matched points on a segment into one row, with the travel time to the next segment.

    ``entry`` is a struct with the columns of the passage's first point, and ``next_entry`` has the next passage's entry
    time and segment. The transition is ``driven`` unless the step from this passage's last point is a jump.
    """
    value_columns = [
        name for name in points.columns if name not in ("vehicle_id", "event_time")
    ]
    matched = road_index.matched(with_trip_number(points))
    step_km = distance_km(
        "last.latitude", "last.longitude", "following.latitude", "following.longitude"
    )
    exit_is_jump = is_jump(
        step_km, seconds_between("last.event_time", "following.event_time")
    )
    return collapse_runs(
        matched, TRIP_KEY, "event_time", "segment_id", [*value_columns, "distance_km"]
    ).select(
        *TRIP_KEY,
        "segment_id",
        col("first.event_time").alias("entered_at"),
        col("last.event_time").alias("last_seen_at"),
        col("row_count").alias("points"),
        col("following.segment_id").alias("next_segment_id"),
        seconds_between("first.event_time", "following.event_time").alias(
            "travel_seconds"
        ),
        col("first").alias("entry"),
        struct("following.event_time", "following.segment_id").alias("next_entry"),
        (col("following").isNotNull() & ~exit_is_jump).alias("driven"),
    )


def moves(passages: DataFrame) -> DataFrame:
    """Return one row per vehicle transition from one segment to the next."""
    return passages.filter(col("next_segment_id").isNotNull()).select(
        col("segment_id").alias("from_segment"),
        col("next_segment_id").alias("to_segment"),
        "vehicle_id",
        "travel_seconds",
        "driven",
    )


def count_moves_per_link(moves: DataFrame) -> DataFrame:
    """Count the moves along each link, giving the weighted edges of the observed road graph."""
    return moves.groupBy("from_segment", "to_segment").agg(count("*").alias("moves"))


def count_moves_and_jumps(moves: DataFrame) -> DataFrame:
    """Count each link's plausible ``moves`` and its ``jumps``, which come from bad GPS fixes and shared ids."""
    counts = (
        count_if("driven").alias("moves"),
        count_if(~col("driven")).alias("jumps"),
    )
    return moves.groupBy("from_segment", "to_segment").agg(*counts)


def with_outflow_share(links: DataFrame) -> DataFrame:
    """Add each link's share of all outgoing moves from its source segment."""
    outflow = links.groupBy("from_segment").agg(F.sum("moves").alias("leaving"))
    return (
        links.join(outflow, "from_segment")
        .withColumn("share", col("moves") / col("leaving"))
        .drop("leaving")
    )


def compute_link_travel_times(moves: DataFrame) -> DataFrame:
    """Compute each link's move count, distinct vehicle count and median travel time."""
    moves = materialise(moves)
    keys = ["from_segment", "to_segment"]
    vehicles = moves.groupBy(*keys).agg(count_distinct("vehicle_id").alias("vehicles"))
    medians = compute_exact_quantiles(
        moves, keys, col("travel_seconds"), {"median_seconds": 0.5}
    )
    return medians.join(vehicles, keys).select(
        *keys, col("value_count").alias("moves"), "vehicles", "median_seconds"
    )


def count_trips_by_origin_destination(
    points: DataFrame, road_index: RoadIndex
) -> DataFrame:
    """Count trips by departure hour and by the segments of their first and last matched points."""
    observation = struct("event_time", "segment_id")
    endpoints = (
        road_index.matched(with_trip_number(points))
        .groupBy(*TRIP_KEY)
        .agg(F.min(observation).alias("departure"), F.max(observation).alias("arrival"))
    )
    return endpoints.groupBy(
        date_trunc("hour", "departure.event_time").alias("departure_hour"),
        col("departure.segment_id").alias("origin"),
        col("arrival.segment_id").alias("destination"),
    ).agg(
        count("*").alias("trips"),
        count_distinct("vehicle_id").alias("vehicles"),
        avg(seconds_between("departure.event_time", "arrival.event_time")).alias(
            "mean_seconds"
        ),
    )
