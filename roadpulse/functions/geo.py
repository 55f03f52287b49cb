"""Distances on a spherical Earth. Coordinates are in degrees, latitude first.

Arguments are column names or other SQL expressions. The formulas are written as SQL because Spark
parses a long expression many times faster than PySpark builds it with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def haversine_sql(
    lat1: str, lon1: str, lat2: str, lon2: str, cos_product: str | None = None
) -> str:
    """Return SQL for the haversine of the central angle between two points, which increases with distance.

    ``cos_product`` is an optional precomputed product of the cosines of both latitudes.
    """
    cos_product = cos_product or f"cos(radians({lat1})) * cos(radians({lat2}))"
    return f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + {cos_product} * pow(sin(radians({lon2} - {lon1}) / 2), 2)"


def arc_length_sql(haversine: str) -> str:
    """Return SQL converting a haversine to an arc length in km, tolerating rounding errors just outside [0, 1].

    Null and NaN yield half the Earth's circumference, which falls outside any search radius.
    """
    return f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(abs({haversine}), 1)))"


def arc_length_km(haversine: str) -> Column:
    return expr(arc_length_sql(haversine))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between two points with finite coordinates."""
    return arc_length_km(haversine_sql(lat1, lon1, lat2, lon2))


def cartesian_sql(lat: str, lon: str) -> tuple[str, str, str]:
    """Return SQL for the point's Earth-centred Cartesian coordinates (x, y, z) in kilometres."""
    return (
        f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))",
        f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))",
        f"{EARTH_RADIUS_KM} * sin(radians({lat}))",
    )


def longitude_delta(from_lon: str, to_lon: str) -> Column:
    """Return the signed longitude difference, wrapped to [-180, 180]."""
    return expr(f"{to_lon} - {from_lon} - 360 * rint(({to_lon} - {from_lon}) / 360)")


def is_valid_coordinate(lat: str, lon: str) -> Column:
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")
