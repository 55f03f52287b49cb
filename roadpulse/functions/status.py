"""Road status constants, classification and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_string,
    isnan,
    lit,
    try_element_at,
    when,
)

from roadpulse.rules import DEFAULT_RULES, StatusRules

CLEAR, SLOW, CONGESTED = STATUSES = ("clear", "slow", "congested")
# Placeholder for a missing status, a missing district or the road of an unmatched ping.
UNKNOWN = "unknown"

# Dashboard colours and the text shown for a missing number.
COLOURS = {CLEAR: "green", SLOW: "orange", CONGESTED: "red", UNKNOWN: "grey"}
NOT_AVAILABLE = "N/A"

# Exclusive bounds for a plausible speed reading, in km/h.
PLAUSIBLE_SPEED_LOWER_BOUND = 0.0
PLAUSIBLE_SPEED_UPPER_BOUND = 150.0


def classify(speed: Column, rules: StatusRules = DEFAULT_RULES) -> Column:
    """Map a mean speed to a status. Return null for null and for NaN, which Spark orders above any threshold."""
    status = (
        when(speed > rules.clear_above, CLEAR)
        .when(speed > rules.slow_above, SLOW)
        .otherwise(CONGESTED)
    )
    return when(speed.isNotNull() & ~isnan(speed), status)


def is_plausible(
    speed: Column,
    above: float = PLAUSIBLE_SPEED_LOWER_BOUND,
    below: float = PLAUSIBLE_SPEED_UPPER_BOUND,
) -> Column:
    """Check whether the speed is strictly between the bounds, which also excludes NaN."""
    return (speed > above) & (speed < below)


def coalesce_unknown(text: Column | str) -> Column:
    return coalesce(text, lit(UNKNOWN))


def colour(status: Column) -> Column:
    """Return the dashboard colour for a status, or null if none is defined."""
    return try_element_at(
        create_map(*(lit(item) for pair in COLOURS.items() for item in pair)), status
    )


def speed_text(speed: Column) -> Column:
    return when(speed.isNull(), NOT_AVAILABLE).otherwise(
        format_string("%.1f", speed + 0.0)
    )


def count_text(count: Column) -> Column:
    return coalesce(count.cast("string"), lit(NOT_AVAILABLE))
