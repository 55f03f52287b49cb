"""Raise and clear congestion alerts from a stream of finalised one-minute windows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, when

from roadpulse.functions.status import CONGESTED
from roadpulse.functions.times import MINUTE, day_key, add_seconds
from roadpulse.operators.ordered import preceding_frame
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.session import cached
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.keyed import KeyedTable
from roadpulse.sinks.snapshots import SnapshotTable
from roadpulse.streaming.runner import EndOfInput
from roadpulse.streaming.traffic import streaming_window_status

ALERT_AFTER_MINUTES = 3


def compute_finalised_minute_status(
    matched: DataFrame, end: EndOfInput, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each segment's status per one-minute tumbling window.

    In append mode, a segment's windows are emitted once, in event-time order.
    """
    minute_rules = replace(rules, window_seconds=MINUTE, slide_seconds=MINUTE)
    return streaming_window_status(matched, minute_rules, end).select(
        "segment_id", "window_start", "status"
    )


class CongestionAlerts(KeyedTable):
    """One row per alert: inserted after ``run_minutes`` consecutive congested minutes, updated when congestion clears.

    The state kept between micro-batches is limited to a few minutes per segment: those that triggered its open
    alert or, if it has none, those that could still contribute to one.
    """

    def __init__(
        self, spark: SparkSession, path: str, run_minutes: int = ALERT_AFTER_MINUTES
    ) -> None:
        schema = "segment_id string, congested_since timestamp, raised_at timestamp, cleared_at timestamp, yyyymmdd int"
        super().__init__(
            spark, f"{path}/alerts", schema, ["segment_id", "raised_at"], ["yyyymmdd"]
        )
        state_schema = "segment_id string, window_start timestamp, status string"
        self.remembered = SnapshotTable(spark, f"{path}/remembered", state_schema)
        self.run_minutes = run_minutes

    def write_epoch(self, minute_status: DataFrame, epoch: Epoch) -> None:
        # State is committed last, so a retried micro-batch starts from the same state.
        if self.remembered.has_applied(epoch.label):
            return
        since = col("congested_since")
        window_start = col("window_start")
        raised_at = add_seconds(since, self.run_minutes * MINUTE)
        alert_cols = (
            "segment_id",
            since,
            raised_at.alias("raised_at"),
            "cleared_at",
            day_key(since).alias("yyyymmdd"),
        )
        last_retained = coalesce(add_seconds(raised_at, -MINUTE), "last_start")
        is_retained = window_start.between(
            add_seconds(last_retained, (1 - self.run_minutes) * MINUTE), last_retained
        )
        with cached(
            self._in_spells(self.remembered.read().unionByName(minute_status))
        ) as sessions:
            self.upsert(
                sessions.filter(window_start == since).select(*alert_cols), epoch.label
            )
            self.remembered.rewrite(
                lambda _: sessions.filter(col("cleared_at").isNull() & is_retained),
                label=epoch.label,
            )

    def _in_spells(self, minute_status: DataFrame) -> DataFrame:
        """Sessionise minutes with a non-null status and add per-session congestion timestamps.

        A session (``spell``) runs up to and including the next uncongested minute. The input has at most one row
        per segment and minute, regardless of ping volume.
        """
        segment_window = Window.partitionBy("segment_id").orderBy("window_start")
        session_window = Window.partitionBy("segment_id", "spell")
        is_uncongested = col("status") != CONGESTED
        window_start = col("window_start")
        run_start = lag(window_start, self.run_minutes - 1).over(
            session_window.orderBy(window_start)
        )
        meets_threshold = ~is_uncongested & (
            add_seconds("run_start", (self.run_minutes - 1) * MINUTE) == window_start
        )
        return (
            minute_status.filter(col("status").isNotNull())
            .withColumn(
                "spell", count_if(is_uncongested).over(preceding_frame(segment_window))
            )
            .withColumn("run_start", run_start)
            .withColumns(
                {
                    "congested_since": F.min(
                        when(meets_threshold, col("run_start"))
                    ).over(session_window),
                    "cleared_at": F.max(
                        when(is_uncongested, add_seconds(window_start, MINUTE))
                    ).over(session_window),
                    "last_start": F.max(window_start).over(session_window),
                }
            )
        )
