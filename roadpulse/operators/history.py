"""Queries over the revision log: time ranges, summaries, latest revisions and audits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_trunc,
    inline,
    isnan,
    lit,
    struct,
    to_date,
    when,
)

from roadpulse.functions.numbers import is_finite, round_to_hundredths, weighted_mean
from roadpulse.functions.status import classify
from roadpulse.functions.times import (
    truncate_to_level,
    timestamp_literal,
    period_offset_micros,
    month_key,
    seconds_between,
)
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.schemas import HISTORY_COLUMNS, STATUS_COLUMNS, WINDOW_KEY

# Sort order for the revisions of a window; the columns after the first are tie-breakers.
REVISION_ORDER = (
    "processing_time",
    "vehicle_count",
    "avg_speed",
    "window_end",
    "status",
)
ROLLUP_LEVELS = ("hour", "day", "month")


def latest_revisions(history: DataFrame) -> DataFrame:
    """Return the latest revision per segment and window, with the number of stored ``revisions``."""
    windows = history.groupBy(*WINDOW_KEY).agg(
        F.max(struct(*REVISION_ORDER)).alias("latest"), F.count("*").alias("revisions")
    )
    return windows.select(*WINDOW_KEY, "latest.*", "revisions").select(
        *HISTORY_COLUMNS, "revisions"
    )


def is_measured() -> Column:
    """Check whether a window has at least one ping and a finite mean speed."""
    return (col("vehicle_count") > 0) & is_finite("avg_speed")


def measured_windows(history: DataFrame) -> DataFrame:
    """Return the latest revisions that have a valid speed measurement."""
    return latest_revisions(history).filter(is_measured())


def within(history: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Filter to windows fully contained in the time range. Both bounds are required."""
    if not start or not end:
        raise ValueError("a history request needs both a start and an end")
    return history.filter(
        (col("window_start") >= timestamp_literal(start))
        & (col("window_end") <= timestamp_literal(end))
    )


def latest_within(
    history: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return the latest revisions fully contained in the range, aggregating only windows with a revision in it.

    Revisions share their window's start, so both bounds are pushed down to the scan. Malformed windows that end inside
    the range but start after it are queried separately; file statistics usually rule them out quickly.
    """
    window_start = col("window_start")
    inverted_windows = (
        within(history, start, end)
        .filter(window_start > timestamp_literal(end))
        .select(*WINDOW_KEY)
    )
    candidates = history.filter(
        window_start.between(timestamp_literal(start), timestamp_literal(end))
    )
    if not inverted_windows.isEmpty():
        candidates = candidates.unionByName(
            history.join(inverted_windows, list(WINDOW_KEY), "semi")
        )
    return within(latest_revisions(candidates), start, end)


def filter_by_segment(history: DataFrame, segment_id: str | None) -> DataFrame:
    """Filter to one segment, or return all rows if ``segment_id`` is None or empty."""
    return history.filter(col("segment_id") == segment_id) if segment_id else history


def summarise(
    history: DataFrame,
    start: datetime | str,
    end: datetime | str,
    level: str = "minute",
    segment_id: str | None = None,
    *,
    latest_only: bool = False,
    weighted: bool = False,
) -> DataFrame:
    """Aggregate mean speed and total volume, grouped and sorted by period, segment and stored status.

    ``level`` is minute, hour or day. By default all stored revisions are weighted equally. ``latest_only``
    excludes superseded revisions, and ``weighted`` weights each mean by its ping count.
    """
    agg_time = truncate_to_level("window_start", level).alias("agg_time")
    filtered = filter_by_segment(history, segment_id)
    speed = (
        weighted_mean("avg_speed", "vehicle_count") if weighted else avg("avg_speed")
    )
    return (
        (latest_within if latest_only else within)(filtered, start, end)
        .groupBy(agg_time, "segment_id", "status")
        .agg(
            round_to_hundredths(speed).alias("avg_speed_agg"),
            F.sum("vehicle_count").alias("total_vehicles"),
        )
        .orderBy("agg_time", "segment_id", "status")
    )


def _is_aligned_window(period_seconds: int, rules: StatusRules) -> Column:
    """Check whether a window has the configured duration and starts on a period boundary."""
    is_aligned = period_offset_micros("window_start", period_seconds) == 0
    return is_aligned & (
        seconds_between("window_start", "window_end") == rules.window_seconds
    )


def weighted_rollup(
    windows: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up measured windows by hour, day and month, using only tumbling windows to avoid double-counting pings."""
    hourly = (
        windows.filter(_is_aligned_window(rules.window_seconds, rules))
        .groupBy("segment_id", date_trunc("hour", "window_start").alias("hour_start"))
        .agg(
            F.count("*").alias("windows"),
            F.sum("vehicle_count").alias("pings"),
            F.sum(col("avg_speed").cast("double") * col("vehicle_count")).alias(
                "speed_sum"
            ),
        )
    )
    periods = (
        struct(
            lit(level).alias("level"), date_trunc(level, "hour_start").alias("agg_time")
        )
        for level in ROLLUP_LEVELS
    )
    return (
        hourly.select("*", inline(array(*periods)))
        .groupBy("level", "agg_time", "segment_id")
        .agg(
            F.sum("windows").alias("windows"),
            F.sum("pings").alias("total_vehicles"),
            (F.sum("speed_sum") / F.sum("pings")).alias("avg_speed"),
        )
        .withColumn("status", classify(col("avg_speed"), rules))
    )


def is_expired(run_date: date, retention_months: int) -> Column:
    """Check whether the retention period, in calendar months from the window's date, has elapsed by the run date."""
    return add_months(to_date("window_start"), retention_months) <= lit(run_date)


def with_listed_flag(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the row's segment exists in ``segments``."""
    segment_ids = segments.select("segment_id", lit(True).alias("listed"))
    return df.join(segment_ids, "segment_id", "left").fillna({"listed": False})


def audit(
    history: DataFrame, segments: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Count replayed rows, malformed windows, NaN speeds and status/speed mismatches per segment and month."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    expected_status = coalesce(classify(col("avg_speed"), rules), lit(""))
    counts = {
        "replayed_rows": F.sum(col("count") - 1),
        "bad_windows": count_rows_where(
            ~_is_aligned_window(rules.slide_seconds, rules)
        ),
        "nan_speeds": count_rows_where(isnan("avg_speed")),
        "wrong_status": count_rows_where(col("status") != expected_status),
    }
    metrics = (
        history.groupBy(*STATUS_COLUMNS)
        .count()
        .groupBy("segment_id", month_key("window_start").alias("yyyymm"))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("window_start").alias("windows"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    return with_listed_flag(metrics, segments).select(
        "segment_id", "yyyymm", "listed", "row_count", "windows", *counts
    )


def batch_metrics(updates: DataFrame) -> DataFrame:
    """Compute the row count, replayed row count, updated segment count and time range for each epoch."""
    return (
        updates.groupBy("epoch_id", *STATUS_COLUMNS)
        .count()
        .groupBy("epoch_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("replayed_rows"),
            count_distinct("segment_id").alias("segments_updated"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_end").alias("last_window_end"),
        )
    )
