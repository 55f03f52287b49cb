"""Plans for map matching pings to roads and evaluating match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import quality
from roadpulse.operators.cleaning import filter_valid_coordinates
from roadpulse.operators.matching import (
    RoadIndex,
    enrich_with_segments,
    find_neighbour_pairs,
)
from roadpulse.operators.polylines import match_to_nearest_polyline
from roadpulse.operators.sequence_matching import SWITCH_COST_KM, match_trips
from roadpulse.plans.inputs import Inputs
from roadpulse.rules import DEFAULT_RULES
from roadpulse.schemas import READING_COLUMNS


def match_pings(
    spark: SparkSession, data_dir: str, *, radius_km: float = DEFAULT_RULES.radius_km
) -> DataFrame:
    """Match each clean ping to the nearest road within the radius, or 'unknown' if there is none.

    Returns one row per input row, with the great-circle distance. Ties are broken by segment table order.
    """
    inputs = Inputs(spark, data_dir)
    return RoadIndex(inputs.segments, radius_km).match(
        inputs.clean_pings.select(*READING_COLUMNS)
    )


def enrich_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich matched pings with their road's name, district and coordinates.

    The join key is the segment ID, so roads that share a name or location do not produce duplicate pings.
    """
    inputs = Inputs(spark, data_dir)
    return enrich_with_segments(inputs.matched_pings, inputs.segments).select(
        "vehicle_id",
        "event_time",
        "speed",
        "segment_id",
        "segment_name",
        "district",
        "segment_lat",
        "segment_lon",
    )


def match_to_polyline(
    spark: SparkSession, data_dir: str, *, radius_km: float = DEFAULT_RULES.radius_km
) -> DataFrame:
    """Match pings to each road's polyline instead of its reference point.

    Returns one row per clean ping with valid coordinates, with the distance in whole metres. Unlike point matching,
    this avoids assigning pings near the ends of a long road to neighbouring roads.
    """
    inputs = Inputs(spark, data_dir)
    ping_columns = ["vehicle_id", "event_time", "latitude", "longitude"]
    matches = match_to_nearest_polyline(
        filter_valid_coordinates(inputs.clean_pings).select(ping_columns),
        inputs.segments,
        radius_km,
    )
    return matches.select(*ping_columns, "segment_id", "distance_m")


def sequence_map_matching(
    spark: SparkSession, data_dir: str, *, switch_cost: float = SWITCH_COST_KM
) -> DataFrame:
    """Match whole trips to roads so that GPS noise does not cause spurious switches to cross streets.

    Returns one row per track point with a road in range. Each trip is assigned the road sequence that minimises
    total distance, with a penalty of ``switch_cost`` kilometres per road change.
    """
    inputs = Inputs(spark, data_dir)
    return match_trips(inputs.track_points, inputs.segments, switch_cost=switch_cost)


def neighbour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road pairs with overlapping match radii, and identify roads that can never be matched.

    Each pair less than 2 km apart is returned in both directions, with its distance.
    """
    return find_neighbour_pairs(Inputs(spark, data_dir).segments)


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matching precision and recall per road, using the tracker-reported road as ground truth.

    Returns one row per road in the segment table, with the road it is most often confused with. Only pings labelled
    with a road in that table are evaluated.
    """
    inputs = Inputs(spark, data_dir)
    return quality.compute_accuracy_per_road(
        inputs.roads.match(inputs.clean_pings), inputs.segments
    )


def match_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    radii_m: tuple[int, ...] = (100, 250, 500, 1000, 2000),
) -> DataFrame:
    """Evaluate the trade-off between coverage and incorrect matches across match radii.

    Returns one row per radius, with matched and unmatched ping counts, plus correct and incorrect counts for
    labelled pings.
    """
    inputs = Inputs(spark, data_dir)
    return quality.sweep_match_radii(inputs.clean_pings, inputs.segments, radii_m)
