"""Data quality reports for the feeds and map matching: missing, late, invalid and duplicate records."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    greatest,
    inline,
    length,
    lit,
    min_by,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.functions.status import is_plausible
from roadpulse.functions.times import DAY, MINUTE, seconds_between
from roadpulse.operators.cleaning import (
    rejection_reason,
    has_segment_label,
    has_vehicle_id,
    normalise,
)
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.ordered import (
    SLICE_COLUMN,
    join_as_of,
    with_time_slice,
    with_previous_row,
    with_running_aggregate,
)
from roadpulse.operators.state import get_latest_windows
from roadpulse.schemas import READING_COLUMNS
from roadpulse.session import materialise
from roadpulse.sources.formats import MessageFormat

OUTCOMES = ("bad_time", "missing_field", "unmatched", "matched")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def triage(messages: DataFrame, wire_format: MessageFormat) -> DataFrame:
    """Decode and normalise every message, adding a rejection ``reason`` that is null for valid pings."""
    is_empty = zeroifnull(length("msg_value")) == 0
    reason = (
        when(is_empty, "empty")
        .when(~col("decoded"), "undecodable")
        .otherwise(rejection_reason())
    )
    return (
        normalise(wire_format.try_decode(messages))
        .withColumn("reason", reason)
        .drop("decoded")
    )


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate readings across feeds of clean pings, counting occurrences per feed in ``<feed>_copies``."""
    tagged_feeds = (
        pings.select(*READING_COLUMNS, lit(name).alias("feed"))
        for name, pings in feeds.items()
    )
    count_exprs = {f"{name}_copies": count_if(col("feed") == name) for name in feeds}
    return (
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy(*READING_COLUMNS)
        .agg(*_alias_columns(count_exprs))
    )


def count_hourly_outcomes(pings: DataFrame, road_index: RoadIndex) -> DataFrame:
    """Count the raw pings received in each hour by validation and matching outcome."""
    outcome = coalesce(
        rejection_reason(),
        when(col("distance_km").isNull(), "unmatched").otherwise("matched"),
    )
    count_exprs = {
        "received": count("*"),
        **{name: count_if(col("outcome") == name) for name in OUTCOMES},
        "implausible_speed": count_if(
            (col("outcome") == "matched") & ~is_plausible(col("speed"))
        ),
        "no_vehicle": count_if(~has_vehicle_id()),
    }
    classified = road_index.match(normalise(pings)).withColumn("outcome", outcome)
    return classified.groupBy(
        date_trunc("hour", "received_at").alias("received_hour")
    ).agg(*_alias_columns(count_exprs))


def compute_accuracy_per_road(matches: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute matching precision and recall for each road in ``segments``, using sender labels as ground truth."""
    label = col("segment_id_actual")
    predicted = col("found")
    confusion_matrix = materialise(
        matches.groupBy(
            label,
            when(col("distance_km").isNotNull(), col("segment_id")).alias("found"),
        )
        .count()
        .join(segments, label == col("segment_id"), "semi")
        .join(segments.select(col("segment_id").alias("found"), "ord"), "found", "left")
    )
    label_stats = confusion_matrix.groupBy(label.alias("segment_id")).agg(
        F.sum("count").alias("labelled"),
        F.sum(when(predicted == label, col("count"))).alias("correct"),
        F.sum(when(predicted.isNull(), col("count"))).alias("missed"),
        min_by(predicted, when(predicted != label, struct(-col("count"), "ord"))).alias(
            "confused_with"
        ),
    )
    prediction_stats = confusion_matrix.groupBy(predicted.alias("segment_id")).agg(
        F.sum("count").alias("assigned")
    )
    count_cols = ["labelled", "assigned", "correct", "missed"]
    return (
        segments.select("segment_id")
        .join(label_stats, "segment_id", "left")
        .join(prediction_stats, "segment_id", "left")
        .fillna(0, count_cols)
        .select(
            "segment_id",
            *count_cols,
            try_divide("correct", "assigned").alias("match_precision"),
            try_divide("correct", "labelled").alias("match_recall"),
            "confused_with",
        )
    )


def sweep_match_radii(
    pings: DataFrame, segments: DataFrame, radii_m: Sequence[int]
) -> DataFrame:
    """Count matches and errors per radius. The nearest road is independent of the radius, so one search is enough."""
    matches = RoadIndex(segments, max(radii_m) / 1000).match(pings)
    is_correct = col("segment_id") == col("segment_id_actual")

    def build_radius_metrics(radius_m: int) -> Column:
        is_within_radius = col("distance_km") < radius_m / 1000
        return struct(
            lit(radius_m).alias("radius_m"),
            count_if(is_within_radius).alias("matched"),
            (count("*") - count_if(is_within_radius)).alias("unmatched"),
            count_if(is_within_radius & has_segment_label() & is_correct).alias(
                "correct"
            ),
            count_if(is_within_radius & has_segment_label() & ~is_correct).alias(
                "wrong"
            ),
        )

    return matches.agg(
        array(*map(build_radius_metrics, radii_m)).alias("sweep")
    ).select(inline("sweep"))


def sweep_allowed_lateness(
    matched_pings: DataFrame, delays_seconds: Sequence[int]
) -> DataFrame:
    """For each allowed delay, count pings that lag the latest previously received event time by more than that delay."""
    timestamps = materialise(matched_pings.select("received_at", "event_time"))
    arrivals = timestamps.groupBy("received_at").agg(
        F.max("event_time").alias("newest")
    )
    arrivals = with_time_slice(arrivals, "received_at", MINUTE)
    high_watermarks = with_running_aggregate(
        arrivals, [], ["received_at"], F.max, "newest", greatest, "front"
    )

    def build_lateness_metrics(delay: int) -> Column:
        late_count = count_if(seconds_between("event_time", "front") > delay)
        return struct(
            lit(delay).alias("delay_seconds"),
            count("*").alias("pings"),
            late_count.alias("late_pings"),
            try_divide(late_count, count("*")).alias("late_share"),
        )

    sweep = timestamps.join(high_watermarks, "received_at").agg(
        array(*map(build_lateness_metrics, delays_seconds)).alias("sweep")
    )
    return sweep.select(inline("sweep"))


def offset_slice(message_count: int) -> Column:
    """Bucket offsets so that both slice size and slice count stay near the square root of the topic's size."""
    return shiftright("msg_offset", math.isqrt(message_count).bit_length())


def find_missing_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges for each ``topic`` and partition."""
    offsets = messages.select("topic", "msg_partition", "msg_offset", "received_at")
    lagged = with_previous_row(
        offsets.withColumn(SLICE_COLUMN, offset_slice(messages.count())),
        ["topic", "msg_partition"],
        "msg_offset",
        ["received_at"],
    )
    previous_offset = col("previous.msg_offset")
    current_offset = col("msg_offset")
    return lagged.filter(previous_offset + 1 < current_offset).select(
        "topic",
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("lost"),
        col("previous.received_at").alias("received_before"),
        col("received_at").alias("received_after"),
    )


def compute_road_coverage(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Summarise the reported windows and the gaps between them for each road in ``segments``."""
    window_starts = with_time_slice(
        history.select("segment_id", "window_start").distinct(), "window_start", DAY
    )
    gap_start = col("previous.window_start")
    gap_seconds = seconds_between(gap_start, "window_start")
    coverage = (
        with_previous_row(window_starts, ["segment_id"], "window_start")
        .groupBy("segment_id")
        .agg(
            count("*").alias("windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.max(gap_seconds).alias("longest_gap_seconds"),
            min_by(
                gap_start,
                when(gap_seconds.isNotNull(), struct(-gap_seconds, gap_start)),
            ).alias("longest_gap_start"),
            count_if(gap_seconds > DAY).alias("gaps_over_day"),
        )
    )
    return (
        segments.select("segment_id")
        .join(coverage, "segment_id", "left")
        .fillna(0, ["windows", "gaps_over_day"])
    )


def with_published_status(matched_pings: DataFrame, history: DataFrame) -> DataFrame:
    """Add the road's latest published status as of each ping's event time, along with the age of that status."""
    publications = get_latest_windows(
        history, keys=("segment_id", "processing_time")
    ).drop("window_end", "vehicle_count")
    pings = materialise(matched_pings)
    joined = join_as_of(
        pings, publications, "segment_id", "event_time", "processing_time", 10 * MINUTE
    )
    return joined.select(
        *matched_pings.columns,
        col("version.status").alias("published_status"),
        col("version.avg_speed").alias("published_speed"),
        seconds_between("version.processing_time", "event_time").alias("age_seconds"),
    )
