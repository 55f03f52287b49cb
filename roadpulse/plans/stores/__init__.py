"""Plans for writing and maintaining the history table and the archive."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    make_timestamp,
    when,
    zeroifnull,
)

from roadpulse.operators.history import summarise
from roadpulse.operators.windows import compute_window_status
from roadpulse.plans.inputs import Inputs
from roadpulse.schemas import HISTORY_COLUMNS, STATUS_COLUMNS
from roadpulse.session import materialise, new_scratch_path
from roadpulse.sinks.archive import HOUR_PARTITION_COLUMNS, Archive
from roadpulse.sinks.database import open_sql_history, scratch_database
from roadpulse.sinks.epochs import iter_epochs
from roadpulse.sinks.history import (
    RETENTION_MONTHS,
    HistoryTable,
    WindowTable,
    starts_in_range,
)


def _build_history_table(inputs: Inputs) -> HistoryTable:
    table = HistoryTable(inputs.spark, new_scratch_path(inputs.spark, "history"))
    table.load(inputs.history)
    return table


def _build_window_table(inputs: Inputs) -> WindowTable:
    table = WindowTable(inputs.spark, new_scratch_path(inputs.spark, "windows"))
    table.load(inputs.history)
    return table


def _build_archive(inputs: Inputs) -> Archive:
    root = new_scratch_path(inputs.spark, "archive")
    archive = Archive(inputs.spark, f"{root}/archive", f"{root}/quarantine")
    for updates, epoch in iter_epochs(inputs.table("status_updates")):
        archive.write_epoch(updates, epoch)
    return archive


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each update batch to the month-partitioned history table.

    Returns one row per stored revision. Identical rows within a batch are deduplicated; incomplete rows are rejected
    and their count is logged.
    """
    inputs = Inputs(spark, data_dir)
    table = _build_history_table(inputs)
    for updates, epoch in iter_epochs(inputs.table("status_updates")):
        table.write_epoch(updates, epoch)
    return table.read().select("yyyymm", "epoch_id", *STATUS_COLUMNS)


def sql_history_job(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str = "status_history",
    options: Mapping[str, str] | None = None,
    start: str = "2024-12-01T00:00",
    end: str = "2025-01-02T00:00",
    level: str = "hour",
    segment_id: str | None = None,
) -> DataFrame:
    """Write the history to a SQL database and query it for a summary.

    Loads the history, then appends each update batch. The last batch is replayed to simulate a restart and is stored
    only once. ``url`` is a JDBC URL, to which ``options`` apply, or ``sqlite:PATH``. The default is a new SQLite file
    in the shared directory, which on a cluster must then be on a mounted file system that supports file locking.
    """
    inputs = Inputs(spark, data_dir)
    with nullcontext(url) if url else scratch_database(spark) as database_url:
        database = open_sql_history(database_url, table, options)
        database.load(inputs.history)
        epochs = list(iter_epochs(inputs.table("status_updates")))
        for updates, epoch in epochs + epochs[-1:]:
            database.write_epoch(updates, epoch)
        return materialise(
            summarise(
                database.read(spark, start, end, segment_id),
                start,
                end,
                level,
                segment_id,
            )
        )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the revision log into a table with the latest revision of each window.

    ``revisions`` is the number of rows each window had in the log.
    """
    return (
        _build_window_table(Inputs(spark, data_dir))
        .read()
        .select(*HISTORY_COLUMNS, "revisions")
    )


def history_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update batches into the compacted table, which has one row per window.

    ``action`` indicates whether a window was kept, updated or inserted. Month partitions without updates are not
    rewritten.
    """
    inputs = Inputs(spark, data_dir)
    table = _build_window_table(inputs)
    table.merge(inputs.table("status_updates"))
    return table.read().select(*STATUS_COLUMNS, "action")


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-12-31T12:00",
    end: str = "2025-01-01T12:00",
) -> DataFrame:
    """Backfill a time range from stored pings and return the full history table.

    This picks up pings that arrived too late for the stream. Within the range, each window has one row, with
    ``origin`` set to 'backfill'.
    """
    inputs = Inputs(spark, data_dir)
    table = _build_history_table(inputs)
    table.backfill(compute_window_status(inputs.matched_pings), start, end)
    origin = when(starts_in_range(start, end), "backfill").otherwise("kept")
    return table.read().select(*STATUS_COLUMNS, origin.alias("origin"))


def history_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = "2025-01-15",
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Delete history rows past the retention period and return the remaining rows.

    Retention is measured in calendar months from a window's date. Only partitions with expired rows are rewritten.
    """
    table = _build_history_table(Inputs(spark, data_dir))
    table.expire(date.fromisoformat(run_date), months)
    return table.read().select(*HISTORY_COLUMNS)


def archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each update batch to the hourly archive and return the archived and quarantined rows.

    Returns one row per distinct update, with its destination. Updates without a window start have no hour partition.
    """
    archive = _build_archive(Inputs(spark, data_dir))
    quarantined = archive.quarantine.read().withColumns(
        {"destination": lit("quarantine"), "epoch_id": col("epoch")}
    )
    all_updates = (
        archive.read()
        .withColumn("destination", lit("archive"))
        .unionByName(quarantined, allowMissingColumns=True)
    )
    return all_updates.select(
        "destination", *HOUR_PARTITION_COLUMNS, "epoch_id", *STATUS_COLUMNS
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small files and summarise its contents per hour and road.

    Each batch adds a file to every hour partition it writes to. ``files`` is the partition's count after compaction.
    """
    archive = _build_archive(Inputs(spark, data_dir))
    archive.compact()
    aggregations = {
        "row_count": count("*"),
        "epochs": count_distinct("epoch_id"),
        "total_vehicles": F.sum(zeroifnull("vehicle_count")),
    }
    hour_start = make_timestamp(*HOUR_PARTITION_COLUMNS, lit(0), lit(0))
    return (
        archive.read()
        .groupBy(*HOUR_PARTITION_COLUMNS, "segment_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(archive.file_counts(), [*HOUR_PARTITION_COLUMNS])
        .select(hour_start.alias("hour_start"), "segment_id", *aggregations, "files")
    )
