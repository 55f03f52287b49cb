"""Graph analytics on the road network: jam clustering, reachability, PageRank and missing road detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from roadpulse.functions.numbers import is_finite
from roadpulse.functions.times import DAY, MINUTE, timestamp_literal, period_number
from roadpulse.operators import graphs, grid
from roadpulse.operators.cleaning import filter_valid_coordinates
from roadpulse.operators.matching import NEIGHBOUR_KM
from roadpulse.operators.ordered import merge_intervals, with_time_slice
from roadpulse.operators.tracks import with_outflow_share
from roadpulse.session import materialise

_JAM_PERIOD_SECONDS = 15 * MINUTE
# Four of a cell's eight neighbours. Edges are undirected, so the other four link back to it.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def jam_node() -> Column:
    """Build a jam's graph node ID. The smallest ID in a group is its earliest jam, with ties broken by ``ord``."""
    return array(unix_micros("episode_start"), col("ord").cast("long"))


def with_start_period(jams: DataFrame) -> DataFrame:
    return jams.withColumn(
        "period", period_number("episode_start", _JAM_PERIOD_SECONDS)
    )


def explode_active_periods(jams: DataFrame) -> DataFrame:
    """Explode each jam to one row per ``period`` it spans, for joining to jams that start during it."""
    first, last = (
        period_number(time, _JAM_PERIOD_SECONDS)
        for time in ("episode_start", "episode_end")
    )
    return jams.withColumn("period", explode(sequence(first, last)))


def with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``; an isolated node forms its own component."""
    labelled = nodes.join(graphs.connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def cluster_jams(
    jams: DataFrame, segments: DataFrame, within_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Assign each jam on a known segment to a cluster: a connected component of nearby jams that overlap in time."""
    jam_nodes = materialise(
        jams.join(segments, "segment_id").select(
            jam_node().alias("node"),
            "segment_id",
            "episode_start",
            "episode_end",
            "lat",
            "lon",
        )
    )
    jam_starts = with_start_period(jam_nodes).select(
        "period",
        col("node").alias("b"),
        "episode_start",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
    )
    # Roads can share coordinates. Merge their overlapping jams into the earliest to avoid generating every pair.
    inclusive_end = timestamp_micros(unix_micros("episode_end") - 1)
    closed_intervals = with_time_slice(
        jam_nodes.withColumns({"episode_end": inclusive_end, "a": col("node")}),
        "episode_start",
        DAY,
    )
    merged_jams = merge_intervals(
        closed_intervals, ["lat", "lon"], "episode_start", "episode_end", {"a": F.min}
    )
    active_jams = explode_active_periods(merged_jams).withColumnsRenamed(
        {"episode_start": "first", "episode_end": "last"}
    )
    edges = grid.join_within_radius(
        jam_starts, active_jams, within_km, ["period"]
    ).filter(
        col("episode_start").between(col("first"), col("last")) & (col("a") != col("b"))
    )
    members = materialise(with_connected_component(jam_nodes, edges))
    clusters = (
        members.groupBy("component", "segment_id")
        .agg(F.min("node").alias("first"), F.max("episode_end").alias("end"))
        .groupBy("component")
        .agg(
            min_by("segment_id", "first").alias("cluster_segment"),
            timestamp_micros(col("component")[0]).alias("cluster_start"),
            F.max("end").alias("cluster_end"),
            count("*").alias("cluster_segments"),
        )
    )
    return (
        members.select("component", "segment_id", "episode_start")
        .join(clusters, "component")
        .drop("component")
    )


def find_reachable_roads(
    flows: DataFrame,
    max_travel_seconds: int = 5 * MINUTE,
    min_vehicles: int = 2,
    *,
    segments: DataFrame | None = None,
    area_km: float = 20.0,
) -> DataFrame:
    """Find the roads reachable from each road within the time limit, over links driven by at least ``min_vehicles``.

    If ``segments`` is given, roads in the same area are searched together. This saves work without changing the result.
    """
    links = flows.filter(col("vehicles") >= min_vehicles).select(
        col("from_segment").alias("source"),
        col("to_segment").alias("target"),
        ceil("median_seconds").alias("cost"),
    )
    if segments is not None:
        locations = segments.select("segment_id", "lat", "lon").toDF(
            "source", "latitude", "longitude"
        )
        areas = grid.with_grid_cell(locations, area_km).select(
            "source", struct(*grid.CELL_COLUMNS).alias("area")
        )
        links = links.join(areas, "source", "left")
    return graphs.cheapest_routes(links, max_travel_seconds).withColumnRenamed(
        "cost", "seconds"
    )


def compute_pagerank(volumes: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each known segment's PageRank over the observed road graph, weighted by transition count."""
    links = with_outflow_share(materialise(volumes)).withColumnsRenamed(
        {"from_segment": "source", "to_segment": "target"}
    )
    return graphs.page_rank(
        segments.select(col("segment_id").alias("node")), links
    ).toDF("segment_id", "importance")


def cluster_unmatched_pings(
    matches: DataFrame, cells_per_degree: int = 1000, min_pings: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells dense with unmatched pings to find roads and yards missing from the segment list."""
    no_gps_fix = (col("latitude") == 0) & (col("longitude") == 0)
    cell = array(
        *(floor(col(name) * cells_per_degree) for name in ("latitude", "longitude"))
    )
    dense_cells = materialise(
        filter_valid_coordinates(matches)
        .filter(col("distance_km").isNull() & ~no_gps_fix)
        .groupBy(cell.alias("node"))
        .agg(
            count("*").alias("pings"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
        .filter(col("pings") >= min_pings)
    )
    node = col("node")
    neighbour = explode(
        array(
            *(
                array(node[0] + north, node[1] + east)
                for north, east in _FORWARD_NEIGHBOUR_OFFSETS
            )
        )
    )
    edges = dense_cells.select(node.alias("a"), neighbour.alias("b")).join(
        dense_cells.select(node.alias("b")), "b", "semi"
    )
    min_cell = col("component").cast("array<int>")
    return (
        with_connected_component(dense_cells, edges)
        .groupBy(min_cell[0].alias("cell_lat"), min_cell[1].alias("cell_lon"))
        .agg(
            count("*").alias("cells"),
            F.sum("pings").alias("pings"),
            (F.sum("lat_sum") / F.sum("pings")).alias("lat"),
            (F.sum("lon_sum") / F.sum("pings")).alias("lon"),
        )
    )


def impute_speeds_from_neighbours(
    segments: DataFrame,
    states: DataFrame,
    fresh_since: datetime | str,
    within_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Impute a speed for every known segment connected through its neighbours to one with a fresh state."""
    fresh_states = states.filter(
        is_finite("avg_speed") & (col("window_end") >= timestamp_literal(fresh_since))
    )
    # Collapse roads with the same coordinates and freshness into one node, weighted by road count.
    is_fresh = col("avg_speed").isNotNull()
    roads = segments.join(fresh_states, "segment_id", "left").select(
        "segment_id",
        "avg_speed",
        struct("lat", "lon", is_fresh.alias("is_fresh")).alias("node"),
    )
    nodes = materialise(
        roads.groupBy("node").agg(
            avg("avg_speed").alias("value"), count("*").alias("weight")
        )
    )
    targets = nodes.filter(~col("node.is_fresh")).select("node", "node.lat", "node.lon")
    sources = nodes.select(
        col("node").alias("source"), "weight", "node.lat", "node.lon"
    )
    links = grid.join_within_radius(
        targets.toDF("target", "latitude", "longitude"), sources, within_km
    )
    imputed = graphs.propagate_from_seeds(nodes.filter("node.is_fresh"), links)
    return roads.join(imputed, "node", "left").select(
        "segment_id", "wave", coalesce("avg_speed", "value").alias("est_speed")
    )
