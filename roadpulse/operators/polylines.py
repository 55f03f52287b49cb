"""Match pings to a road's polyline instead of its single reference point.

Distances are measured in a planar projection centred on the ping, in which a road's line segments are straight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    cos,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    min_by,
    radians,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadpulse.functions.geo import EARTH_RADIUS_KM, longitude_delta
from roadpulse.functions.numbers import is_finite
from roadpulse.functions.status import coalesce_unknown
from roadpulse.operators import grid
from roadpulse.operators.evaluation import with_column_no_pushdown
from roadpulse.operators.matching import deduplicate_road_locations
from roadpulse.rules import DEFAULT_RULES
from roadpulse.session import materialise

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
# Roads that share a vertex are equidistant up to floating-point error, so treat distances within 1 mm as a tie.
TIE_TOLERANCE_KM = 1e-6
# The projection is invalid for a line segment with an endpoint further east or west of the ping than this.
MAX_DEGREES_EAST = 90
_MIN_CELL_EDGE_KM = 0.4


def split_into_line_segments(segments: DataFrame) -> DataFrame:
    """Split each road into ``tail``-to-``head`` line segments; a road without a polyline falls back to its point."""
    vertices = F.filter(
        "polyline", lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
    )
    point_fallback = when(
        is_finite("lat") & is_finite("lon"), array_repeat(struct("lat", "lon"), 2)
    )
    polyline = col("course")
    lines = arrays_zip(
        F.slice(polyline, 1, size(polyline) - 1).alias("tail"),
        F.slice(polyline, 2, size(polyline) - 1).alias("head"),
    )
    geometries = segments.withColumn(
        "course", when(size(vertices) >= 2, vertices).otherwise(point_fallback)
    )
    return geometries.filter(polyline.isNotNull()).select(
        "segment_id", "ord", inline(lines)
    )


def _explode_to_grid_cells(
    lines: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Replicate each line segment to every grid cell that may contain a ping within the radius of it.

    Each line is split into steps no longer than a cell edge, and cells are selected around each step's midpoint.
    """
    tail_lat = col("tail.lat")
    tail_lon = col("tail.lon")
    delta_lat = col("head.lat") - tail_lat
    delta_lon = longitude_delta("tail.lon", "head.lon")

    # Clip the line: only the part between the poles can be near a ping, however far out of range a vertex is.
    max_lat = 90 + radius_km / KM_PER_DEGREE
    crossings = [
        try_divide(limit - tail_lat, delta_lat) for limit in (-max_lat, max_lat)
    ]
    clip_start = greatest(least(*crossings), lit(0.0))
    clip_end = least(greatest(*crossings), lit(1.0))
    clipped = lines.withColumns(
        {"first": clip_start, "span": clip_end - clip_start}
    ).filter(col("span") >= 0)

    length_km = hypot(delta_lat, delta_lon) * col("span") * KM_PER_DEGREE
    clipped = clipped.withColumns(
        {"length_km": length_km, "steps": floor(length_km / edge_km) + 1}
    )
    fraction = col("first") + col("span") * (col("step") - 0.5) / col("steps")
    midpoints = clipped.withColumn("step", explode(sequence(lit(1), "steps"))).select(
        *lines.columns,
        (tail_lat + fraction * delta_lat).alias("lat"),
        (tail_lon + fraction * delta_lon).alias("lon"),
        (col("length_km") / col("steps") / 2).alias("half_km"),
    )

    # Near a pole the projection underestimates distances, by a factor bounded by the ping's longitude offset.
    axis_distance_km = (
        EARTH_RADIUS_KM * F.abs(cos(radians("lat"))) - col("half_km") - radius_km
    )
    max_lon_offset = radius_km / greatest(
        axis_distance_km, lit(radius_km / math.radians(MAX_DEGREES_EAST))
    )
    buffered = midpoints.withColumn(
        "reach_km", col("half_km") + radius_km * sqrt(1 + max_lon_offset / 2)
    )
    return (
        grid.explode_to_nearby_cells(buffered, "reach_km", edge_km)
        .select(*grid.CELL_COLUMNS, *lines.columns)
        .distinct()
    )


def join_lines_within_radius(
    positions: DataFrame, lines: DataFrame, radius_km: float
) -> DataFrame:
    """Join each position to every line segment strictly within the radius, adding ``distance_km``."""
    edge_km = max(radius_km, _MIN_CELL_EDGE_KM)
    line_cells = materialise(_explode_to_grid_cells(lines, radius_km, edge_km))
    position_cells = grid.with_grid_cell(positions, edge_km).withColumn(
        "scale", KM_PER_DEGREE * cos(radians("latitude"))
    )
    projected = (
        position_cells.join(line_cells, [*grid.CELL_COLUMNS])
        .withColumns(
            {
                f"{end}_east": longitude_delta("longitude", f"{end}.lon")
                for end in ("tail", "head")
            }
        )
        .selectExpr(
            "*",
            "tail_east * scale AS x",
            "(head_east - tail_east) * scale AS dx",
            f"(tail.lat - latitude) * {KM_PER_DEGREE}D AS y",
            f"(head.lat - tail.lat) * {KM_PER_DEGREE}D AS dy",
        )
        .selectExpr(
            "*",
            "least(greatest(try_divide(-(x * dx + y * dy), dx * dx + dy * dy), 0), 1) AS along",
        )
    )
    is_projectable = (
        expr("greatest(abs(tail_east), abs(head_east))") <= MAX_DEGREES_EAST
    )
    distance = when(
        is_projectable, expr("sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2))")
    )
    within_radius = with_column_no_pushdown(projected, "distance_km", distance).filter(
        col("distance_km") < radius_km
    )
    return within_radius.select(*positions.columns, *lines.columns, "distance_km")


def _find_nearest_polyline(
    positions: DataFrame, lines: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest road's ``segment_id`` and ``least_km`` for each position with a road within the radius."""
    return (
        join_lines_within_radius(positions, lines, radius_km)
        .withColumn(
            "least_km",
            F.min("distance_km").over(Window.partitionBy(*positions.columns)),
        )
        .filter(col("distance_km") <= col("least_km") + TIE_TOLERANCE_KM)
        .groupBy(positions.columns)
        .agg(
            min_by("segment_id", "ord").alias("segment_id"),
            F.min("least_km").alias("least_km"),
        )
    )


def match_to_nearest_polyline(
    pings: DataFrame, segments: DataFrame, radius_km: float = DEFAULT_RULES.radius_km
) -> DataFrame:
    """Add ``segment_id`` and ``distance_m`` to pings with valid coordinates; unmatched pings get 'unknown' and null.

    Positions are deduplicated, so millions of identical pings from a depot need only one search. Nearly all positions
    match within a small radius, which has few candidate lines; only the rest are searched at the full radius.
    """
    position_cols = ["latitude", "longitude"]
    inner_radius_km = radius_km / 10
    lines = materialise(deduplicate_road_locations(split_into_line_segments(segments)))
    positions = materialise(pings.select(position_cols).distinct())
    near_matches = materialise(
        _find_nearest_polyline(positions, lines, inner_radius_km).filter(
            col("least_km") + TIE_TOLERANCE_KM < inner_radius_km
        )
    )
    far_matches = _find_nearest_polyline(
        positions.join(near_matches, position_cols, "anti"),
        lines,
        radius_km + 2 * TIE_TOLERANCE_KM,
    )
    matches = near_matches.unionByName(far_matches.filter(col("least_km") < radius_km))
    return pings.join(matches, position_cols, "left").select(
        *pings.columns,
        coalesce_unknown("segment_id").alias("segment_id"),
        floor(col("least_km") * 1000 + 0.5).cast("int").alias("distance_m"),
    )
