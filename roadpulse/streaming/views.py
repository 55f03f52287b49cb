"""Materialized views over a stream of cleaned pings, each with its own query and output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.operators.matching import RoadIndex
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.sinks.table import EpochTable
from roadpulse.streaming import alerts, status, vehicles
from roadpulse.streaming.runner import EndOfInput, StreamRun
from roadpulse.streaming.traffic import BatchMetrics, streaming_window_status

VIEW_NAMES = (
    "revisions",
    "batch_metrics",
    "late_pings",
    "closed_windows",
    "dedup_status",
    "positions",
    "sessions",
    "alerts",
    "speeds",
)


@dataclass(frozen=True)
class View:
    """A streaming DataFrame and the table its micro-batches are written to."""

    rows: DataFrame
    table: EpochTable
    output_mode: str = "append"

    def start(self, runner: StreamRun) -> StreamingQuery:
        return runner.start(self.rows, self.table.write_epoch, self.output_mode)

    def finish(
        self,
        runner: StreamRun,
        await_query: Callable[
            [StreamingQuery], object
        ] = StreamingQuery.awaitTermination,
    ) -> None:
        """Process the entire backlog, then signal end of input to permanently close all open windows and sessions."""
        available_now_runner = replace(runner, trigger_seconds=None)
        await_query(self.start(available_now_runner))
        available_now_runner.end_of_input(self.rows.sparkSession).announce()
        await_query(self.start(available_now_runner))


class PingViews:
    """Builds the views, with their tables under ``root``. The ``end`` signal flushes their pending state."""

    def __init__(
        self,
        pings: DataFrame,
        segments: DataFrame,
        root: str,
        end: EndOfInput,
        rules: StatusRules = DEFAULT_RULES,
    ) -> None:
        self.spark = pings.sparkSession
        self.pings = pings
        self.segments = segments
        self.root = root
        self.end = end
        self.rules = rules

    @cached_property
    def _roads(self) -> RoadIndex:
        return RoadIndex(self.segments, self.rules.radius_km)

    @cached_property
    def _matched(self) -> DataFrame:
        return self._roads.matched(self.pings)

    def revisions(self) -> View:
        """Log a new revision of every window updated by a batch, with the window's latest arrival time."""
        table = EpochTable(
            self.spark,
            f"{self.root}/revisions",
            f"received_at timestamp, {schemas.STATUS_SCHEMA}",
        )
        return View(
            streaming_window_status(
                self._matched, self.rules, received_at=F.max("received_at")
            ),
            table,
            "update",
        )

    def batch_metrics(self) -> View:
        """Count the windows and segments updated by each batch."""
        table = BatchMetrics(self.spark, f"{self.root}/batch_metrics")
        return View(streaming_window_status(self._matched, self.rules), table, "update")

    def late_pings(self) -> View:
        """Capture pings that arrive too late for at least one window."""
        # Spark cannot prune columns through a batch handler, and would otherwise read, shuffle and cache them all.
        pings = self._matched.select(
            "received_at", "vehicle_id", "event_time", "speed", "segment_id"
        )
        return View(
            pings, status.LatePings(self.spark, f"{self.root}/late_pings", self.rules)
        )

    def closed_windows(self) -> View:
        """Emit each window once, when the watermark finalises it."""
        table = EpochTable(
            self.spark, f"{self.root}/closed_windows", schemas.STATUS_SCHEMA
        )
        return View(streaming_window_status(self._matched, self.rules, self.end), table)

    def dedup_status(self) -> View:
        """Emit each finalised window once, computed from deduplicated pings."""
        table = EpochTable(
            self.spark, f"{self.root}/dedup_status", schemas.STATUS_SCHEMA
        )
        return View(
            status.compute_deduplicated_status(self._matched, self.end, self.rules),
            table,
        )

    def positions(self) -> View:
        """Track the latest known position and road segment of every vehicle."""
        table = vehicles.VehiclePositions(
            self.spark, f"{self.root}/positions", self._roads
        )
        return View(vehicles.get_latest_pings(self.pings), table, "update")

    def sessions(self) -> View:
        """Group each vehicle's pings into driving sessions."""
        table = EpochTable(self.spark, f"{self.root}/sessions", vehicles.SESSION_SCHEMA)
        return View(
            vehicles.sessions(self.pings, self.end, self.rules.lateness_seconds), table
        )

    def alerts(self) -> View:
        """Generate congestion alerts."""
        table = alerts.CongestionAlerts(self.spark, f"{self.root}/alerts")
        return View(
            alerts.compute_finalised_minute_status(self._matched, self.end, self.rules),
            table,
        )

    def speeds(self, usual_speeds: DataFrame) -> View:
        """Compare five-minute average speeds with the baseline for each segment and hour of day."""
        table = status.SpeedComparison(self.spark, f"{self.root}/speeds", usual_speeds)
        return View(
            status.compute_live_speeds(self._matched, self.rules.lateness_seconds),
            table,
            "update",
        )
