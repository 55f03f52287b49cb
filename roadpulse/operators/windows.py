"""Speed, volume and status per segment and sliding window, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    floor,
    struct,
    unix_micros,
    when,
    window,
)

from roadpulse.functions.numbers import is_finite
from roadpulse.functions.status import classify, is_plausible
from roadpulse.operators.cleaning import (
    has_vehicle_id,
    filter_valid_coordinates,
    filter_plausible_speeds,
)
from roadpulse.rules import DEFAULT_RULES, StatusRules


def sliding_window(rules: StatusRules) -> Column:
    """Return half-open, clock-aligned sliding windows over ``event_time``."""
    return window(
        "event_time",
        f"{rules.window_seconds} seconds",
        f"{rules.slide_seconds} seconds",
    )


def speed_and_volume_aggregates(speed: Column | str = "speed") -> list[Column]:
    """Return the aggregates required by ``status_columns``. The volume counts pings, not vehicles."""
    return [avg(speed).alias("mean_speed"), count(speed).alias("pings")]


def status_columns(rules: StatusRules) -> list[Column]:
    """Return the six status columns of an aggregated window. The mean speed is classified before the cast to float."""
    return [
        col("segment_id"),
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        col("mean_speed").cast("float").alias("avg_speed"),
        col("pings").cast("int").alias("vehicle_count"),
        classify(col("mean_speed"), rules).alias("status"),
    ]


def compute_window_status(
    matched: DataFrame, rules: StatusRules = DEFAULT_RULES, **extra: Column
) -> DataFrame:
    """Compute the status per segment and non-empty window, plus any ``extra`` aggregates aliased by keyword."""
    windows = matched.groupBy("segment_id", sliding_window(rules)).agg(
        *speed_and_volume_aggregates(),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    return windows.select(*status_columns(rules), *extra)


def compute_plausible_window_status(
    matched: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the window status from plausible speeds only, with the unfiltered status for comparison."""
    plausible = is_plausible(col("speed"))
    windows = matched.groupBy("segment_id", sliding_window(rules)).agg(
        *speed_and_volume_aggregates(when(plausible, col("speed"))),
        count_if(~plausible).cast("int").alias("rejected_count"),
        classify(avg("speed"), rules).alias("unfiltered_status"),
    )
    return windows.select(*status_columns(rules), "rejected_count", "unfiltered_status")


def compute_distinct_vehicle_status(
    matched: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the status per segment and clock minute from each vehicle's latest speed, taking the lowest on ties."""
    latest_per_vehicle = (
        matched.filter(has_vehicle_id() & is_finite("speed"))
        .groupBy(
            "segment_id",
            date_trunc("minute", "event_time").alias("window_start"),
            "vehicle_id",
        )
        .agg(
            F.min(struct(-unix_micros("event_time"), "speed")).alias("latest"),
            count("*").alias("pings"),
        )
    )
    return (
        latest_per_vehicle.groupBy("segment_id", "window_start")
        .agg(
            count("*").alias("vehicles"),
            F.sum("pings").alias("pings"),
            avg("latest.speed").alias("avg_speed"),
        )
        .withColumn("status", classify(col("avg_speed"), rules))
    )


def build_heat_map(
    pings: DataFrame, cells_per_degree: int = 100, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate clean pings into hourly speed and volume per latitude/longitude grid cell, without map matching."""
    return (
        filter_plausible_speeds(filter_valid_coordinates(pings))
        .groupBy(
            date_trunc("hour", "event_time").alias("hour_start"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("pings"),
            count_distinct(when(has_vehicle_id(), col("vehicle_id"))).alias("vehicles"),
            avg("speed").alias("avg_speed"),
        )
        .withColumn("status", classify(col("avg_speed"), rules))
    )
