"""A 3D spatial grid that turns proximity joins into equi-joins.

Points are converted to Cartesian coordinates, so the poles, the antimeridian and out-of-range
coordinates need no special handling. A chord is never longer than its arc, so any point within
a given great-circle distance also lies inside the sphere of that radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadpulse.functions.geo import EARTH_RADIUS_KM, cartesian_sql, distance_km
from roadpulse.functions.numbers import is_finite
from roadpulse.session import materialise

AXES = ("x", "y", "z")
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
# One millimetre, well above floating-point error. Every comparison errs towards keeping a cell.
TOLERANCE_KM = 1e-6


def sum_over_axes(term: str) -> str:
    """Return SQL that sums a term over the three axes, with ``@`` as the axis placeholder."""
    return "(" + " + ".join(term.replace("@", axis) for axis in AXES) + ")"


def centre_sql(edge_km: float) -> str:
    """Return SQL for the centre of a row's cell, with ``@`` as the axis placeholder."""
    return f"((cell_@ + 0.5D) * {edge_km}D)"


def with_grid_cell(points: DataFrame, edge_km: float) -> DataFrame:
    """Add cell columns for ``latitude`` and ``longitude``; at least one is null unless both inputs are finite."""
    axes = cartesian_sql("latitude", "longitude")
    return points.withColumns(
        {
            cell: expr(f"int(floor(nanvl({axis} / {edge_km}D, NULL)))")
            for cell, axis in zip(CELL_COLUMNS, axes)
        }
    )


def explode_to_nearby_cells(
    sites: DataFrame, radius_km: float | str, edge_km: float
) -> DataFrame:
    """Explode each site to one row per surface cell within the radius, adding its Cartesian coordinates.

    ``radius_km`` is a number or a column name. Sites without a finite ``lat`` and ``lon`` are dropped.
    """
    site_cells = sites.filter(is_finite("lat") & is_finite("lon"))
    site_cells = site_cells.withColumns(
        dict(zip(AXES, map(expr, cartesian_sql("lat", "lon"))))
    )
    for axis, cell in zip(AXES, CELL_COLUMNS):
        first, last = (
            f"int(floor(({axis} {sign} ({radius_km} + {TOLERANCE_KM}D)) / {edge_km}D))"
            for sign in "-+"
        )
        site_cells = site_cells.withColumn(
            cell, expr(f"explode(sequence({first}, {last}))")
        )
    return _filter_intersecting_cells(site_cells, radius_km, edge_km)


def split_cells(
    site_cells: DataFrame, factor: int, radius_km: float, new_edge_km: float
) -> DataFrame:
    """Subdivide the cells from ``explode_to_nearby_cells`` by ``factor`` along each axis."""
    for cell in CELL_COLUMNS:
        site_cells = site_cells.withColumn(
            cell,
            expr(f"explode(sequence({cell} * {factor}, ({cell} + 1) * {factor} - 1))"),
        )
    return _filter_intersecting_cells(site_cells, radius_km, new_edge_km)


def _filter_intersecting_cells(
    site_cells: DataFrame, radius_km: float | str, edge_km: float
) -> DataFrame:
    """Keep rows whose cell intersects both the site's search radius and the Earth's surface."""
    centre = centre_sql(edge_km)
    half_edge = f"{edge_km / 2}D"
    squared_distance = sum_over_axes(
        f"pow(greatest(abs(@ - {centre}) - {half_edge}, 0), 2)"
    )
    min_squared_norm, max_squared_norm = (
        sum_over_axes(f"pow(abs({centre}) {sign} {half_edge}, 2)") for sign in "-+"
    )
    return site_cells.filter(
        f"sqrt({squared_distance}) <= {radius_km} + {TOLERANCE_KM}D"
        f" AND sqrt({min_squared_norm}) <= {EARTH_RADIUS_KM + TOLERANCE_KM}D"
        f" AND sqrt({max_squared_norm}) >= {EARTH_RADIUS_KM - TOLERANCE_KM}D"
    )


def join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join points (``latitude``, ``longitude``) to the sites (``lat``, ``lon``) strictly inside the radius.

    Only the sites are replicated, about a dozen times, so they should be the smaller side. The result
    has the columns of both inputs plus ``distance_km``.
    """
    # Spark's size estimates ignore explode. Materialise first so the broadcast decision uses the actual size.
    site_cells = materialise(
        explode_to_nearby_cells(sites, radius_km, radius_km).drop(*AXES)
    )
    return (
        with_grid_cell(points, radius_km)
        .join(site_cells, [*CELL_COLUMNS, *extra_join_keys])
        .withColumn("distance_km", distance_km("latitude", "longitude", "lat", "lon"))
        .filter(col("distance_km") < radius_km)
        .drop(*CELL_COLUMNS)
    )
