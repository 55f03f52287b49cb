"""Traffic job that computes road status from a GPS message stream and writes the state, history and archive stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.cleaning import clean, filter_plausible_speeds
from roadpulse.operators.history import batch_metrics
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.state import LAST_WRITE
from roadpulse.operators.windows import compute_window_status
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.sinks.archive import Archive
from roadpulse.sinks.epochs import Epoch, EpochSink
from roadpulse.sinks.history import HistoryTable
from roadpulse.sinks.state import StateStore
from roadpulse.sinks.table import EpochTable
from roadpulse.sources.formats import MessageFormat
from roadpulse.streaming.clock import ShiftedEventClock
from roadpulse.streaming.feeds import SnapshotFeed, StateWatcher, StatusChangeFeed
from roadpulse.streaming.runner import EndOfInput, StreamRun

DEFAULT_TRIGGER_SECONDS = 90


class BatchMetrics(EpochTable):
    """Stores one row per batch with the number of windows and segments it updated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "epoch_id bigint, row_count bigint, replayed_rows bigint, segments_updated bigint, "
            "first_window_start timestamp, last_window_end timestamp"
        )
        super().__init__(spark, path, schema)

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        self.append(
            batch_metrics(updates.withColumn("epoch_id", lit(epoch.number))),
            epoch.label,
        )


class TrafficStores:
    """Default layout of the job's stores under a single root directory."""

    def __init__(
        self, spark: SparkSession, root: str, state_policy: str = LAST_WRITE
    ) -> None:
        self.state = StateStore(spark, f"{root}/state", state_policy)
        self.history = HistoryTable(spark, f"{root}/history")
        self.archive = Archive(spark, f"{root}/archive", f"{root}/quarantine")
        self.metrics = BatchMetrics(spark, f"{root}/metrics")
        self.snapshots = StateWatcher(
            self.state, SnapshotFeed(spark, f"{root}/snapshots")
        )
        self.changes = StatusChangeFeed(spark, f"{root}/changes")

    def sinks(self, *, archive: bool = True) -> list[EpochSink]:
        """Return the sinks in write order, with the state store first to minimise dashboard latency."""
        return (
            [self.state, self.history, self.archive]
            if archive
            else [self.state, self.history]
        )


def streaming_window_status(
    matched: DataFrame,
    rules: StatusRules = DEFAULT_RULES,
    end: EndOfInput | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Apply ``compute_window_status`` to a stream.

    Only matched pings advance the watermark, so a bad clock on an unmatched tracker cannot affect it.
    """
    clock = ShiftedEventClock(rules.lateness_seconds, rules.slide_seconds, end)
    return clock.restored(
        compute_window_status(clock.watermarked(matched), rules, **extra_aggs),
        "window_start",
        "window_end",
    )


def start_traffic_job(
    messages: DataFrame,
    wire_format: MessageFormat,
    road_index: RoadIndex,
    sinks: Sequence[EpochSink],
    runner: StreamRun,
    rules: StatusRules = DEFAULT_RULES,
    *,
    plausible_only: bool = False,
) -> StreamingQuery:
    """Start a query that writes each batch's updated windows to every sink in order.

    A failed write fails the job. On restart Spark retries the batch, and stores that have already
    committed it are left unchanged.
    """
    pings = clean(wire_format.decode(messages))
    matched = road_index.matched(
        filter_plausible_speeds(pings) if plausible_only else pings
    )

    def write_to_sinks(updates: DataFrame, epoch: Epoch) -> None:
        for sink in sinks:
            sink.write_epoch(updates, epoch)

    return runner.start(
        streaming_window_status(matched, rules), write_to_sinks, "update"
    )
