"""Startup, checkpointing and end-of-input handling for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from roadpulse.files import Folder
from roadpulse.functions.times import DAY
from roadpulse.session import cached, configure, overriding
from roadpulse.sinks.epochs import Epoch

BatchHandler = Callable[[DataFrame, Epoch], object]

# A watermark delay longer than the span between any two timestamps with four-digit years.
UNBOUNDED_LATENESS_SECONDS = 10_001 * 366 * DAY
_END_OF_TIME_SECONDS = 3 * UNBOUNDED_LATENESS_SECONDS

_STATE_PARTITIONS_PER_CORE = 4
_MIN_CLUSTER_PARTITIONS = 32
_PARTITION_HEADROOM_LIMIT = 512
_STATEFUL_TASKS_PER_CORE = 4

_FIRST_START_FILE = "first_started_at"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_UNBOUNDED_PARTITION_COUNT = 1 << 24
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's state changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_BY_OUTPUT_MODE = {
    "update": {
        # With a single stateful operator, late rows are filtered by the current watermark rather than the
        # previous one. A window behind the watermark then accepts no rows, regardless of batch timing.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        # A no-data batch would only evict state, which the next batch does anyway.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    },
    "append": {
        "spark.sql.streaming.statefulOperator.allowMultiple": "true",
        # In append mode, a no-data batch emits the rows finalised by the latest watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # Merge sessions before the shuffle so that a hot key does not overload a single task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    },
}


@dataclass(frozen=True)
class StreamRun:
    """Runs a named streaming query that resumes from its checkpoint on restart.

    Without ``trigger_seconds``, the query processes all available data and terminates. State is stored in RocksDB
    unless the session configures another provider. The first run permanently fixes the number of state partitions:
    ``state_partitions`` if given, otherwise ``spark.sql.shuffle.partitions`` if set. The default in local mode is
    one per core. To allow for scaling out, a cluster defaults to four per core, clamped to between 32 and 512,
    but never fewer than its core count.
    """

    name: str
    checkpoint_root: str
    trigger_seconds: float | None = None
    state_partitions: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.checkpoint_root}/{self.name}"

    def first_started_at(self, spark: SparkSession) -> datetime:
        """Return the time of the first call to this method, persisted in the checkpoint across restarts."""
        folder = Folder(spark, self.checkpoint)
        if not folder.exists(_FIRST_START_FILE):
            folder.write_text(_FIRST_START_FILE, datetime.now(timezone.utc).isoformat())
        return datetime.fromisoformat(folder.read_text(_FIRST_START_FILE))

    def end_of_input(self, spark: SparkSession) -> EndOfInput:
        return EndOfInput(spark, f"{self.checkpoint}/end_of_input")

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query and call ``handler`` on each non-empty batch. An error in the handler fails the query."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            with cached(_coalesce_state_partitions(batch_df)) as cached_df:
                # count() populates the cache. With AQE this would take two passes, each reporting its own metrics.
                if cached_df.count():
                    # Stateful queries disable AQE, but processing the materialised batch needs it.
                    with overriding(session, {_AQE_ENABLED_KEY: "true"}):
                        handler(
                            cached_df,
                            Epoch(
                                batch_id,
                                session.sparkContext.getLocalProperty(
                                    "sql.streaming.queryId"
                                ),
                            ),
                        )

        spark = configure(stream.sparkSession)
        writer = (
            stream.writeStream.queryName(self.name)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
        )
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        state_store_conf = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        # A query copies the session config at startup.
        with overriding(
            spark,
            {
                _SHUFFLE_PARTITIONS_KEY: self._partitions(spark),
                **state_store_conf,
                **_SETTINGS_BY_OUTPUT_MODE[output_mode],
            },
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def _partitions(self, spark: SparkSession) -> str:
        cores = spark.sparkContext.defaultParallelism
        cluster_partitions = min(
            _PARTITION_HEADROOM_LIMIT,
            max(_MIN_CLUSTER_PARTITIONS, _STATE_PARTITIONS_PER_CORE * cores),
        )
        min_partitions = (
            1 if spark.sparkContext.master.startswith("local") else cluster_partitions
        )
        configured_partitions = self.state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        return str(configured_partitions or max(min_partitions, cores))


def _coalesce_state_partitions(batch_df: DataFrame) -> DataFrame:
    """Coalesce a stateful batch to a few tasks per core, each processing its state partitions sequentially.

    Every task in a stateful batch reports a metric for each state partition, so with one task per partition the
    number of metric updates would grow quadratically. Stateless batches keep their partition count.
    """
    session = batch_df.sparkSession
    # Every query starts with AQE enabled, and Spark disables it for stateful queries.
    is_stateful = session.conf.get(_AQE_ENABLED_KEY) == "false"
    max_tasks = _STATEFUL_TASKS_PER_CORE * session.sparkContext.defaultParallelism
    # Spark 4.1 cannot cache a batch with an output ordering. coalesce() clears it even if no partitions are merged.
    return batch_df.coalesce(max_tasks if is_stateful else _UNBOUNDED_PARTITION_COUNT)


class EndOfInput:
    """Signals the end of a bounded stream so that all pending state is flushed.

    Spark closes windows and sessions only when later events advance the watermark. The signal is a marker file in a
    watched directory, read as a single far-future sentinel event and filtered out right after ``withWatermark``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def announce(self) -> None:
        """Write the end-of-input marker. Any data arriving after the next batch is dropped."""
        if not self._folder.exists("end"):
            self._folder.write_text("end", "end\n")

    def watermark(
        self, stream: DataFrame, time_col: str, lateness_seconds: int, **keys: Column
    ) -> DataFrame:
        """Apply a watermark that also advances on the end-of-input marker.

        ``keys`` sets the sentinel event's join keys, because Spark filters out null keys before the watermark.
        """
        sentinel_time = timestamp_seconds(lit(_END_OF_TIME_SECONDS))
        sentinel = (
            self._spark.readStream.text(self._folder.path)
            .withColumns({time_col: sentinel_time, **keys})
            .drop("value")
        )
        combined = stream.unionByName(sentinel, allowMissingColumns=True)
        return combined.withWatermark(time_col, f"{lateness_seconds} seconds").filter(
            col(time_col) < sentinel_time
        )
