"""Jam episodes and status transitions over time. Inputs have one row per segment and window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from roadpulse.functions.numbers import is_finite
from roadpulse.functions.status import CONGESTED, STATUSES, UNKNOWN, coalesce_unknown
from roadpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from roadpulse.operators.ordered import (
    merge_intervals,
    with_time_slice,
    cumulative_frame,
)


def find_jam_episodes(windows: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Merge each segment's overlapping or adjacent congested windows into one row per jam, summing ``sum_cols``."""
    congested = windows.filter(
        (col("status") == CONGESTED) & (col("window_end") > col("window_start"))
    ).select(
        "segment_id",
        col("window_start").alias("episode_start"),
        col("window_end").alias("episode_end"),
        lit(1).alias("windows"),
        when(is_finite("avg_speed"), col("avg_speed")).alias("min_speed"),
        *sum_cols,
    )
    jams = merge_intervals(
        with_time_slice(congested, "episode_start", DAY),
        ["segment_id"],
        "episode_start",
        "episode_end",
        {"windows": F.sum, "min_speed": F.min, **dict.fromkeys(sum_cols, F.sum)},
    )
    duration = seconds_between("episode_start", "episode_end").alias("duration_seconds")
    return jams.select(
        "segment_id",
        "episode_start",
        "episode_end",
        duration,
        "windows",
        "min_speed",
        *sum_cols,
    )


def rank_most_congested(
    jams: DataFrame, segments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known segments by total jam duration for each district and month."""
    totals = jams.groupBy(
        "segment_id", trunc("episode_start", "month").alias("month_start")
    ).agg(
        F.sum("duration_seconds").alias("congested_seconds"),
        count("*").alias("episodes"),
    )
    segment_info = segments.select(
        "segment_id",
        "segment_name",
        "ord",
        coalesce_unknown("district").alias("district"),
    )
    rank_window = Window.partitionBy("district", "month_start").orderBy(
        desc("congested_seconds"), "ord"
    )
    return (
        totals.join(segment_info, "segment_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "district",
            "month_start",
            "place",
            "segment_id",
            "segment_name",
            "congested_seconds",
            "episodes",
        )
    )


def count_status_transitions(
    windows: DataFrame, step_seconds: int = MINUTE
) -> DataFrame:
    """Count each segment's status transitions between windows ``step_seconds`` apart, including self-transitions."""
    classified = windows.filter(col("status").isin(*STATUSES))
    to_windows = classified.select(
        "segment_id", "window_start", col("status").alias("to_status")
    )
    from_windows = classified.select(
        "segment_id",
        add_seconds("window_start", step_seconds).alias("window_start"),
        col("status").alias("from_status"),
    )
    return (
        from_windows.join(to_windows, ["segment_id", "window_start"])
        .groupBy("segment_id", "from_status", "to_status")
        .agg(count("*").alias("pairs"))
        .withColumn(
            "share",
            col("pairs")
            / F.sum("pairs").over(Window.partitionBy("segment_id", "from_status")),
        )
    )


def status_timeline(
    windows: DataFrame,
    segments: DataFrame,
    start: datetime | str,
    end: datetime | str,
    step_seconds: int = HOUR,
) -> DataFrame:
    """Count the known segments in each status at every time step from ``start`` to ``end``.

    To avoid a cross join of segments and steps, each status change decrements one counter and increments
    another. The counts are a running sum of these deltas over the steps, whose number depends only on the request.
    """
    num_steps = int((as_utc(end) - as_utc(start)).total_seconds() // step_seconds) + 1
    effective_step = greatest(
        ceil(seconds_between(timestamp_literal(start), "window_end") / step_seconds),
        lit(0),
    )
    status = coalesce_unknown(when(col("status").isin(*STATUSES), col("status")))
    changes = (
        windows.withColumn("step", effective_step)
        .filter(col("step") < num_steps)
        .groupBy("segment_id", "step")
        .agg(max_by(status, struct("window_end", "window_start")).alias("shown"))
        .join(segments, "segment_id", "semi")
        .withColumn(
            "before",
            lag("shown", 1, UNKNOWN).over(
                Window.partitionBy("segment_id").orderBy("step")
            ),
        )
    )
    initial_statuses = segments.select(
        lit(0).cast("long").alias("step"), lit(UNKNOWN).alias("shown")
    )
    all_steps = windows.sparkSession.range(num_steps).toDF("step")
    statuses = (*STATUSES, UNKNOWN)
    deltas = [
        (count_if(col("shown") == name) - count_if(col("before") == name)).alias(name)
        for name in statuses
    ]
    step_deltas = (
        changes.unionByName(initial_statuses, allowMissingColumns=True)
        .unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(*deltas)
    )
    cumulative_window = cumulative_frame(Window.orderBy("step"))
    return step_deltas.select(
        add_seconds(timestamp_literal(start), col("step") * step_seconds).alias(
            "at_time"
        ),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_segments")
            for name in statuses
        ),
    )
