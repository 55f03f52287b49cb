"""Approximate aggregates using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_trunc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
    xxhash64,
)

from roadpulse.functions.status import coalesce_unknown
from roadpulse.operators.cleaning import has_vehicle_id, filter_plausible_speeds
from roadpulse.session import materialise

# 2^14 registers give a standard error of 0.8% in at most 8 kB. Small groups use far less memory.
_HLL_BITS = 14
# Limits the relative rank error to 0.1%.
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_vehicles(
    matched_pings: DataFrame, segments: DataFrame
) -> DataFrame:
    """Estimate distinct vehicles per road and hour, per road, per district and overall.

    Pings are read once; each rollup level merges the HyperLogLog sketches of the level below.
    """

    def merge_sketches(sketches: DataFrame, area: Column) -> DataFrame:
        return sketches.groupBy(area.alias("area")).agg(
            F.sum("pings").alias("pings"), hll_union_agg("sketch").alias("sketch")
        )

    hourly_sketches = materialise(
        matched_pings.filter(has_vehicle_id())
        .groupBy(
            col("segment_id").alias("area"),
            date_trunc("hour", "event_time").alias("hour_start"),
        )
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg(xxhash64("vehicle_id"), _HLL_BITS).alias("sketch"),
        )
    )
    road_sketches = merge_sketches(hourly_sketches, col("area"))
    district_sketches = merge_sketches(
        road_sketches.join(segments, col("area") == col("segment_id"), "left"),
        coalesce_unknown("district"),
    )
    sketches_by_level = {
        "segment_hour": hourly_sketches,
        "segment": road_sketches,
        "district": district_sketches,
        "network": merge_sketches(district_sketches, lit("all")),
    }
    tagged_sketches = (
        sketches.withColumn("level", lit(level))
        for level, sketches in sketches_by_level.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_sketches
    ).select(
        "level",
        "area",
        "hour_start",
        "pings",
        hll_sketch_estimate("sketch").alias("vehicles"),
    )


def estimate_speed_percentiles(matched_pings: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentiles of plausible speeds per road and day."""
    percentiles = {"p15_speed": 0.15, "p50_speed": 0.5, "p85_speed": 0.85}
    estimates = percentile_approx(
        col("speed").cast("double"), list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_plausible_speeds(matched_pings)
        .groupBy("segment_id", to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("pings"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(pings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the vehicle ids that account for at least ``min_share`` of all pings with an id.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts only the candidates, which avoids keeping a counter for every vehicle.
    """
    vehicle_ids = pings.filter(has_vehicle_id()).select("vehicle_id")
    (candidates,) = vehicle_ids.freqItems(["vehicle_id"], min_share / 2).first()
    candidate_or_null = when(
        col("vehicle_id").isin(candidates), col("vehicle_id")
    ).alias("vehicle_id")
    counts = vehicle_ids.groupBy(candidate_or_null).agg(count("*").alias("est_pings"))
    return (
        counts.agg(
            collect_list(struct("*")).alias("senders"),
            F.sum("est_pings").alias("total_pings"),
        )
        .select(inline("senders"), "total_pings")
        .filter(
            col("vehicle_id").isNotNull()
            & (col("est_pings") / col("total_pings") >= min_share)
        )
    )
