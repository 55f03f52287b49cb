"""Storage for the current state of each road segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse import schemas
from roadpulse.operators import state
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.snapshots import SnapshotTable


class StateStore(SnapshotTable):
    """A snapshot table of key-value entries, each tagged with the epoch that last wrote it."""

    def __init__(
        self, spark: SparkSession, path: str, policy: str = state.LAST_WRITE
    ) -> None:
        super().__init__(
            spark, path, f"{schemas.STATE_ENTRY_SCHEMA}, last_epoch_id bigint"
        )
        self.policy = policy

    def load(self, entries: DataFrame) -> None:
        """Overwrite the store with the given entries."""
        self.rewrite(lambda _: entries.withColumn("last_epoch_id", lit(None)))

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        """Upsert the latest window for each road segment. Retrying the last epoch is idempotent."""
        self.rewrite(
            lambda entries: state.apply_epoch(
                entries, updates, epoch.number, self.policy
            )
        )

    def states(self) -> DataFrame:
        return state.decode(self.read())
