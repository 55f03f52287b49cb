"""Streaming variants of road status: deduplicated status, baseline speed comparison and late ping capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hour,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from roadpulse.functions.numbers import safe_divide
from roadpulse.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    day_key,
    period_start,
    add_seconds,
)
from roadpulse.operators.cleaning import filter_plausible_speeds
from roadpulse.operators.windows import (
    sliding_window,
    speed_and_volume_aggregates,
    status_columns,
)
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.schemas import WINDOW_KEY
from roadpulse.session import materialise, write_and_observe
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.keyed import KeyedTable
from roadpulse.sinks.snapshots import SnapshotTable
from roadpulse.sinks.table import EpochTable
from roadpulse.streaming.clock import ShiftedEventClock
from roadpulse.streaming.runner import EndOfInput


def compute_deduplicated_status(
    matched: DataFrame, end: EndOfInput, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the final window status from deduplicated readings, for append mode.

    A reading stays in state only while one of its windows is open. Unlike ``dropDuplicates``, ``groupBy``
    deduplicates before the shuffle, so a producer stuck resending a reading cannot overload a task.
    """
    # Group by event time as an integer so that only the window determines when state is evicted.
    dedup_keys = (
        "vehicle_id",
        unix_micros("event_time"),
        "latitude",
        "longitude",
        "speed",
    )
    clock = ShiftedEventClock(rules.lateness_seconds, rules.slide_seconds, end)
    readings = (
        clock.watermarked(matched)
        .groupBy("segment_id", sliding_window(rules), *dedup_keys)
        .count()
    )
    windows = (
        readings.groupBy("segment_id", "window")
        .agg(*speed_and_volume_aggregates())
        .select(status_columns(rules))
    )
    return clock.restored(windows, "window_start", "window_end")


class LatePings(EpochTable):
    """Stores matched pings that arrive too late for a window, which an aggregation would silently drop.

    The watermark is tracked in a separate table, using the same rule as the aggregation.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: StatusRules = DEFAULT_RULES
    ) -> None:
        schema = (
            "received_at timestamp, watermark timestamp, vehicle_id string, event_time timestamp, speed float, "
            "segment_id string, windows_lost int"
        )
        super().__init__(spark, f"{path}/pings", schema)
        self.progress = SnapshotTable(spark, f"{path}/progress", "newest timestamp")
        self.rules = rules

    def write_epoch(self, matched: DataFrame, epoch: Epoch) -> None:
        # The watermark is committed last, so a retried batch is evaluated against the same watermark.
        if self.progress.has_applied(epoch.label):
            return
        progress = self.progress.read().select(unix_micros("newest")).first()
        if progress and not self.has_applied(epoch.label):
            next_progress = self._append_late(matched, progress[0], epoch.label)
            self.progress.rewrite(lambda _: next_progress, epoch.label)
        else:
            # The first batch has no late pings, and a batch interrupted after its append has already stored them.
            event_times = matched.select("event_time")
            self.progress.rewrite(
                lambda existing: existing.union(event_times).agg(
                    F.max("newest").alias("newest")
                ),
                epoch.label,
            )

    def _append_late(
        self, matched: DataFrame, max_event_micros: int, label: str
    ) -> DataFrame:
        """Append the late pings and return the next ``progress`` row, computed in the same pass."""
        watermark = timestamp_micros(
            lit(max_event_micros - self.rules.lateness_seconds * MICROS_PER_SECOND)
        )
        new_max_micros = write_and_observe(
            lambda pings: self.append(
                self._late(pings.withColumn("watermark", watermark)), label
            ),
            matched,
            greatest(F.max(unix_micros("event_time")), lit(max_event_micros)),
        )
        return self.spark.range(1, numPartitions=1).select(
            timestamp_micros(lit(new_max_micros)).alias("newest")
        )

    def _late(self, pings: DataFrame) -> DataFrame:
        last_window_start = period_start("event_time", self.rules.slide_seconds)
        end_offset_seconds = range(
            self.rules.window_seconds, 0, -self.rules.slide_seconds
        )
        window_ends = (
            add_seconds(last_window_start, seconds) for seconds in end_offset_seconds
        )
        windows_lost = sum(
            ((col("event_time") < end) & (end <= col("watermark"))).cast("int")
            for end in window_ends
        )
        return pings.withColumn("windows_lost", windows_lost).filter(
            col("windows_lost") > 0
        )


def compute_live_speeds(
    matched: DataFrame, lateness_seconds: int, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the average plausible speed per segment and tumbling window, for update mode."""
    clock = ShiftedEventClock(lateness_seconds, interval_seconds)
    speeds = (
        clock.watermarked(filter_plausible_speeds(matched))
        .groupBy("segment_id", window("event_time", f"{interval_seconds} seconds"))
        .agg(count("*").alias("pings"), avg("speed").alias("live_speed"))
        .select(
            "segment_id",
            col("window.start").alias("window_start"),
            "pings",
            "live_speed",
        )
    )
    return clock.restored(speeds, "window_start")


class SpeedComparison(KeyedTable):
    """Stores live speeds joined to the baseline ``usual_speed`` per segment and ``hour_of_day``, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str, usual_speeds: DataFrame) -> None:
        schema = (
            "segment_id string, window_start timestamp, pings bigint, live_speed double, usual_speed double, "
            "speed_ratio double, yyyymmdd int"
        )
        super().__init__(spark, path, schema, WINDOW_KEY, ["yyyymmdd"])
        self.usual_speeds = materialise(usual_speeds)

    def write_epoch(self, speeds: DataFrame, epoch: Epoch) -> None:
        comparison = (
            speeds.withColumns(
                {
                    "hour_of_day": hour("window_start"),
                    "yyyymmdd": day_key("window_start"),
                }
            )
            .join(self.usual_speeds, ["segment_id", "hour_of_day"], "left")
            .withColumn(
                "speed_ratio", safe_divide(col("live_speed"), col("usual_speed"))
            )
        )
        self.upsert(comparison, epoch.label)
