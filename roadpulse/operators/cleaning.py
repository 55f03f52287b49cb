"""Parse, cast and filter raw pings. These functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from roadpulse.functions.geo import is_valid_coordinate
from roadpulse.functions.status import (
    PLAUSIBLE_SPEED_LOWER_BOUND,
    PLAUSIBLE_SPEED_UPPER_BOUND,
    is_plausible,
)
from roadpulse.functions.times import parse_iso
from roadpulse.operators.evaluation import with_column_no_pushdown


def normalise(pings: DataFrame) -> DataFrame:
    """Replace ``timestamp_text`` with ``event_time`` (null if unparseable) and cast the coordinates and speed."""
    parsed = with_column_no_pushdown(
        pings, "event_time", parse_iso(col("timestamp_text"))
    )
    dtypes = {"latitude": "double", "longitude": "double", "speed": "float"}
    return parsed.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    ).drop("timestamp_text")


def has_reading() -> Column:
    """Check that coordinates and speed are non-null. NaN is allowed, so ``dropna`` would be too strict."""
    return (
        col("latitude").isNotNull()
        & col("longitude").isNotNull()
        & col("speed").isNotNull()
    )


def rejection_reason() -> Column:
    """Return the reason ``clean`` would drop a normalised ping, or null if it would be kept."""
    return when(col("event_time").isNull(), "bad_time").when(
        ~has_reading(), "missing_field"
    )


def clean(pings: DataFrame) -> DataFrame:
    """Normalise pings and keep those with a parseable timestamp, coordinates and speed. Ranges are not validated."""
    return normalise(pings.filter(has_reading())).filter(col("event_time").isNotNull())


def has_vehicle_id() -> Column:
    """Check that ``vehicle_id`` is neither null nor empty."""
    return col("vehicle_id").isNotNull() & (col("vehicle_id") != "")


def has_segment_label() -> Column:
    """Check that the producer-supplied label ``segment_id_actual`` is neither null nor empty."""
    return col("segment_id_actual").isNotNull() & (col("segment_id_actual") != "")


def filter_valid_coordinates(pings: DataFrame) -> DataFrame:
    return pings.filter(is_valid_coordinate("latitude", "longitude"))


def filter_plausible_speeds(
    pings: DataFrame,
    lower: float = PLAUSIBLE_SPEED_LOWER_BOUND,
    upper: float = PLAUSIBLE_SPEED_UPPER_BOUND,
) -> DataFrame:
    return pings.filter(is_plausible(col("speed"), lower, upper))
