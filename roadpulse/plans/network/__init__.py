"""Graph analyses of the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import bottlenecks, congestion, network, tracks, zones
from roadpulse.plans.inputs import Inputs


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster concurrent jams on nearby roads into area-wide events.

    Returns one row per jam on a road in the segment table. Each event is identified by its earliest jam.
    """
    inputs = Inputs(spark, data_dir)
    return network.cluster_jams(
        congestion.find_jam_episodes(inputs.latest_windows), inputs.segments
    )


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each jam to its parent and root jams, and report its delay.

    Returns one row per jam on a road in the segment table. Jams propagate only along observed vehicle moves,
    regardless of the distance between roads; GPS jumps are excluded.
    """
    inputs = Inputs(spark, data_dir)
    jams = bottlenecks.jams_with_delay(inputs.latest_windows)
    return bottlenecks.trace_jam_propagation(
        jams, tracks.count_moves_and_jumps(inputs.moves), inputs.segments
    )


def jam_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bottlenecks by the delay their jams cause on other roads.

    Returns one row per road whose jams have propagated. ``place`` ranks where mitigation would help most.
    """
    return bottlenecks.rank_bottlenecks(
        jam_propagation(spark, data_dir), Inputs(spark, data_dir).segments
    )


def traffic_zones(
    spark: SparkSession, data_dir: str, *, resolution: float = 1.0
) -> DataFrame:
    """Assign each road to a zone such that most traffic stays within its zone.

    Zones are communities in the graph of observed moves; a higher ``resolution`` produces smaller zones. Physically
    impossible moves are excluded and counted in ``zone_jumps``.
    """
    inputs = Inputs(spark, data_dir)
    return zones.assign_traffic_zones(
        tracks.count_moves_and_jumps(inputs.moves), inputs.segments, resolution
    )


def travel_time_reach(
    spark: SparkSession, data_dir: str, *, budget_seconds: int = 300
) -> DataFrame:
    """Find the roads reachable from each road within ``budget_seconds``, using observed travel times.

    Returns one row per road pair, with the fastest route's duration in seconds and link count. Only links traversed
    by at least two vehicles are used.
    """
    inputs = Inputs(spark, data_dir)
    return network.find_reachable_roads(
        tracks.compute_link_travel_times(inputs.moves),
        budget_seconds,
        segments=inputs.segments,
    )


def segment_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score roads by how much of the network's traffic flows to them.

    Scores are computed with PageRank on the graph of observed moves and sum to 1.
    """
    inputs = Inputs(spark, data_dir)
    return network.compute_pagerank(
        tracks.count_moves_per_link(inputs.moves), inputs.segments
    )


def unmapped_road_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched pings to find roads and yards missing from the segment table.

    Returns one row per cluster of adjacent 0.001-degree grid cells, with its centroid.
    """
    inputs = Inputs(spark, data_dir)
    return network.cluster_unmatched_pings(inputs.roads.match(inputs.clean_pings))


def fill_state_from_neighbours(
    spark: SparkSession, data_dir: str, *, fresh_since: str = "2024-12-31T23:52"
) -> DataFrame:
    """Impute speeds for roads with missing or stale state from nearby roads with fresh state.

    Returns one row per road in the segment table. ``wave`` is the hop count from a road with fresh state (0 for that
    road itself), so higher values indicate less reliable estimates.
    """
    inputs = Inputs(spark, data_dir)
    return network.impute_speeds_from_neighbours(
        inputs.segments, inputs.states, fresh_since
    )
