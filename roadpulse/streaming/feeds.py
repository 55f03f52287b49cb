"""Change feeds for clients. A batch may contain any number of polls or epochs, in order."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    lag,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unix_micros,
)

from roadpulse.functions.status import UNKNOWN, coalesce_unknown
from roadpulse.functions.times import timestamp_literal
from roadpulse.operators import state
from roadpulse.session import cached
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.snapshots import SnapshotTable
from roadpulse.sinks.table import EpochTable


class _PublishedSnapshot(NamedTuple):
    message_no: int
    digest: list[int] | None


def _snapshot_digest() -> Column:
    """Aggregate road states into an order-independent 128-bit digest based on SHA-256."""
    fields = struct(
        "segment_id",
        col("avg_speed") + 0.0,
        "vehicle_count",
        "status",
        unix_micros("window_end"),
    )
    digest = sha2(to_json(fields), 256)
    return array(
        *(
            bit_xor(conv(substring(digest, start, 16), 16, -10).cast("long"))
            for start in (1, 17)
        )
    )


class SnapshotFeed(EpochTable):
    """Consumes successive polls of the state store and appends the full snapshot whenever it changes.

    Empty snapshots are neither published nor tracked. After a restart, the last published snapshot is recovered from
    the feed itself, so each batch needs at most one write, and none if nothing has changed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "message_no int, polled_at timestamp, message_type string, segment_id string, avg_speed double, "
            "vehicle_count int, status string, window_end timestamp"
        )
        super().__init__(spark, f"{path}/feed", schema)
        self._remembered: _PublishedSnapshot | None = None

    def write_epoch(self, polls: DataFrame, epoch: Epoch) -> None:
        if self.has_applied(epoch.label):
            return
        last_snapshot = self._last_sent()
        message_no_by_poll = {}
        with cached(
            state.decode(polls).withColumn("poll", unix_micros("polled_at"))
        ) as states:
            # Collects only one row per poll in this batch, regardless of the number of segments.
            for poll, digest in sorted(
                states.groupBy("poll").agg(_snapshot_digest()).collect()
            ):
                if digest != last_snapshot.digest:
                    last_snapshot = _PublishedSnapshot(
                        last_snapshot.message_no + 1, digest
                    )
                    message_no_by_poll[poll] = last_snapshot.message_no
            if message_no_by_poll:
                changed_polls = states.sparkSession.createDataFrame(
                    pa.table(
                        {
                            "poll": list(message_no_by_poll),
                            "message_no": list(message_no_by_poll.values()),
                        }
                    )
                )
                messages = states.join(changed_polls, "poll").withColumn(
                    "message_type", lit(state.TRAFFIC_UPDATE)
                )
                # Invalidate the cached digest: if the write fails, only the feed shows whether it was committed.
                self._remembered = None
                self.append(messages, epoch.label)
        self._remembered = last_snapshot

    def _last_sent(self) -> _PublishedSnapshot:
        if self._remembered:
            return self._remembered
        feed = self.read()
        message_no = (
            feed.agg(F.max("message_no")).first()[0] if self.folder.exists() else None
        )
        if message_no is None:
            return _PublishedSnapshot(0, None)
        return _PublishedSnapshot(
            message_no,
            feed.filter(col("message_no") == message_no)
            .agg(_snapshot_digest())
            .first()[0],
        )


class StateWatcher:
    """Polls a state store after each batch to update a snapshot feed. Must run after the state store sink."""

    def __init__(self, store: SnapshotTable, feed: SnapshotFeed) -> None:
        self.store = store
        self.feed = feed

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        polled_at = timestamp_literal(datetime.now(timezone.utc)).alias("polled_at")
        self.feed.write_epoch(
            self.store.read().select(polled_at, "state_key", "state_value"), epoch
        )


class StatusChangeFeed(EpochTable):
    """Consumes window updates and appends a row for each segment whose status changes in an epoch.

    A batch is treated as a single epoch unless it has an ``epoch_id`` column.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "epoch_id bigint, segment_id string, old_status string, new_status string, window_end timestamp"
        super().__init__(spark, f"{path}/feed", schema)
        self.current = SnapshotTable(
            spark, f"{path}/current", "segment_id string, status string"
        )

    def seed(self, states: DataFrame) -> None:
        """Set the feed's initial statuses. This is a no-op after a restart."""
        if not self.current.exists():
            self.current.rewrite(lambda _: states)

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        # The current statuses are committed last, so a retried batch starts from the same state.
        if self.current.has_applied(epoch.label):
            return
        if "epoch_id" not in updates.columns:
            updates = updates.withColumn("epoch_id", lit(epoch.number))
        latest_windows = state.get_latest_windows(
            updates, keys=("segment_id", "epoch_id")
        )
        # One row per segment and epoch. The stored status has a null epoch_id, so it sorts first.
        statuses = (
            self.current.read()
            .unionByName(latest_windows, allowMissingColumns=True)
            .fillna({"status": UNKNOWN})
        )
        old_status = coalesce_unknown(
            lag("status").over(Window.partitionBy("segment_id").orderBy("epoch_id"))
        )
        changes = statuses.withColumns(
            {"old_status": old_status, "new_status": col("status")}
        ).filter(col("epoch_id").isNotNull() & (col("old_status") != col("new_status")))
        self.append(changes, epoch.label)
        self.current.rewrite(
            lambda _: state.get_latest_windows(statuses, order=("epoch_id", "status")),
            label=epoch.label,
        )
