"""Merge-on-read tables whose amortised upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from roadpulse.sinks.table import EpochTable, Partition

_CHANGE_COLUMN = "change"


class KeyedTable(EpochTable):
    """Appends each upsert with an increasing ``change`` ID; ``read`` returns the latest rows for each key.

    A partition is compacted into a single change once its deltas are as large as its base. This limits it to roughly
    twice its compacted size, and each row is rewritten only a few times on average.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schema}, {_CHANGE_COLUMN} bigint",
            [*partition_by, _CHANGE_COLUMN],
        )
        self.keys = list(keys)
        self.periods = list(partition_by)

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        return self._newest(super().read(partitions)).drop(_CHANGE_COLUMN)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert rows, replacing all existing rows with the same key. A key must not move between partitions."""
        if self.has_applied(label):
            return
        partitions = (
            sorted(map(tuple, df.select(self.periods).distinct().collect()))
            if self.periods
            else [()]
        )
        changes = {partition: self._changes(partition) for partition in partitions}
        for partition, change_ids in changes.items():
            if len(change_ids) > 1 and self._bytes(partition) >= 2 * self._bytes(
                (*partition, change_ids[0])
            ):
                last_id = lit(change_ids[-1])
                self.rewrite(
                    lambda merged, last_id=last_id: merged.withColumn(
                        _CHANGE_COLUMN, last_id
                    ),
                    [partition],
                )
        next_id = max(
            (change_ids[-1] + 1 for change_ids in changes.values() if change_ids),
            default=0,
        )
        self.append(df.withColumn(_CHANGE_COLUMN, lit(next_id)), label)

    def _newest(self, df: DataFrame) -> DataFrame:
        change_rank = rank().over(
            Window.partitionBy(*self.periods, *self.keys).orderBy(desc(_CHANGE_COLUMN))
        )
        return df.withColumn("age", change_rank).filter("age = 1").drop("age")

    def _changes(self, partition: Partition) -> list[int]:
        files = self.folder.data_files(self.folder_of(partition))
        return sorted(
            {
                int(file.split("/")[-2].removeprefix(f"{_CHANGE_COLUMN}="))
                for file in files
            }
        )

    def _bytes(self, partition: Partition) -> int:
        return self.folder.size(self.folder_of(partition))
