"""Parquet archive of window revisions, partitioned by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
)

from roadpulse import schemas
from roadpulse.functions.times import calendar_parts
from roadpulse.session import write_and_count
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.table import EpochTable, ParquetTable, Partition

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


class Archive(EpochTable):
    """Window revisions partitioned by the UTC hour of ``window_start``.

    Rows with a null ``window_start`` have no hour partition and go to ``quarantine``, which is partitioned by epoch.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str) -> None:
        partition_schema = ", ".join(f"{name} int" for name in HOUR_PARTITION_COLUMNS)
        super().__init__(
            spark,
            path,
            f"{schemas.UPDATE_SCHEMA}, {partition_schema}",
            HOUR_PARTITION_COLUMNS,
        )
        self.quarantine = ParquetTable(
            spark, quarantine_path, f"{schemas.STATUS_SCHEMA}, epoch bigint", ["epoch"]
        )

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        """Deduplicate a batch and write it idempotently."""
        rows = updates.select(*schemas.STATUS_COLUMNS)
        has_window_start = col("window_start").isNotNull()

        def append_batch(batch: DataFrame) -> None:
            extra_columns = {
                "epoch_id": lit(epoch.number),
                **calendar_parts("window_start"),
            }
            self.append(
                batch.filter(has_window_start).distinct().withColumns(extra_columns),
                epoch.label,
            )

        # Check retried batches too: the previous attempt may have failed before writing to quarantine.
        is_retry = self.has_applied(epoch.label)
        invalid_count = (
            rows.filter(~has_window_start).count()
            if is_retry
            else write_and_count(append_batch, rows, ~has_window_start)
        )
        if invalid_count:
            invalid_rows = (
                rows.filter(~has_window_start)
                .distinct()
                .withColumn("epoch", lit(epoch.number))
            )
            self.quarantine.rewrite(lambda _: invalid_rows, [(epoch.number,)])

    def file_counts(self) -> DataFrame:
        """Count the data ``files`` in each hour partition and the distinct ``writes`` that produced them."""
        files = self.spark.read.format("binaryFile").load(
            self.folder.path if self.folder.exists() else []
        )
        # An empty archive has no partition columns to discover.
        missing_columns = {
            name: lit(None).cast("int")
            for name in HOUR_PARTITION_COLUMNS
            if name not in files.columns
        }
        files_by_hour = files.withColumns(missing_columns).groupBy(
            *HOUR_PARTITION_COLUMNS
        )
        write_id = coalesce(
            nullif(regexp_extract("path", _WRITE_ID_PATTERN, 1), lit("")), "path"
        )
        return files_by_hour.agg(
            count("*").cast("int").alias("files"),
            count_distinct(write_id).alias("writes"),
        )

    def compact(self) -> list[Partition]:
        """Compact and return the partitions with files from multiple writes. Large ones still produce several files."""
        self.recover()
        partitions = self.partitions_of(self.file_counts().filter(col("writes") > 1))
        if partitions:
            self.rewrite(lambda df: df, partitions)
        return partitions
