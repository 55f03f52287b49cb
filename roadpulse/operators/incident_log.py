"""Reconcile the status feed with a manually maintained incident log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from roadpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    add_seconds,
    seconds_between,
)
from roadpulse.operators.bottlenecks import jams_with_delay
from roadpulse.session import materialise_and_measure

# Assumed incident duration when the reported end is missing or not after the start.
DEFAULT_DURATION_SECONDS = 15 * MINUTE


def incident_impact(reports: DataFrame, windows: DataFrame) -> DataFrame:
    """Return whether the feed detected a jam during each incident, with lead time, recovery time and total delay.

    ``windows`` must hold latest revisions. Intervals that only share an endpoint do not overlap.
    """
    window_bounds = [unix_seconds(time) for time in ("window_start", "window_end")]
    windows, *feed_range = materialise_and_measure(
        windows, F.min(least(*window_bounds)), F.max(greatest(*window_bounds))
    )
    start = col("started_at")
    reported_end = col("ended_at")
    end = when(reported_end > start, reported_end).otherwise(
        add_seconds(start, DEFAULT_DURATION_SECONDS)
    )
    # Clamp to the feed's time range so a mistyped year cannot explode a report into too many periods.
    feed_start, feed_end = (
        timestamp_seconds(lit(seconds or 0)) for seconds in feed_range
    )
    clamped_bounds = [
        least(greatest(time, feed_start), feed_end) for time in (start, end)
    ]

    def join_overlapping(
        df: DataFrame, row_start: Column, row_end: Column, period_seconds: int
    ) -> DataFrame:
        """Join reports to overlapping rows on the same segment, producing one match per shared period."""

        def explode_periods(lower: Column, upper: Column) -> Column:
            return explode(
                sequence(
                    period_number(lower, period_seconds),
                    period_number(upper, period_seconds),
                )
            )

        pairs = reports.withColumn("period", explode_periods(*clamped_bounds)).join(
            df.withColumn("period", explode_periods(row_start, row_end)),
            ["segment_id", "period"],
        )
        return pairs.filter((row_start < end) & (start < row_end))

    jams = (
        join_overlapping(
            jams_with_delay(windows), col("episode_start"), col("episode_end"), DAY
        )
        .dropDuplicates(["report_id", "episode_start"])
        .groupBy("report_id")
        .agg(
            count("*").alias("jams"),
            F.max(seconds_between("episode_start", start)).alias("lead_seconds"),
            F.max(seconds_between(start, "episode_end")).alias("recovery_seconds"),
            F.sum("delay_seconds").alias("delay"),
        )
    )
    window_counts = (
        join_overlapping(windows, col("window_start"), col("window_end"), HOUR)
        .groupBy("report_id")
        .count()
    )
    verdict = (
        when(col("jams") > 0, "jam")
        .when(col("count") > 0, "no_jam")
        .otherwise("no_data")
    )
    return (
        reports.join(jams, "report_id", "left")
        .join(window_counts, "report_id", "left")
        .withColumns({"verdict": verdict, "jams": zeroifnull("jams")})
        .select(
            "report_id",
            "segment_id",
            "kind",
            "verdict",
            "jams",
            "lead_seconds",
            "recovery_seconds",
            "delay",
        )
    )
