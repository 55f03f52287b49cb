"""History tables, partitioned by month and sorted by road and time within each file."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    current_timestamp,
    date_trunc,
    least,
    lit,
    when,
    zeroifnull,
)

from roadpulse import schemas
from roadpulse.functions.times import timestamp_literal, month_key
from roadpulse.operators import history
from roadpulse.operators.state import get_latest_windows
from roadpulse.session import write_and_count, materialise
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.table import EpochTable, ParquetTable

log = logging.getLogger(__name__)

RETENTION_MONTHS = 3


def is_storable() -> Column:
    """Check that all required columns are non-null. A null ``status`` is allowed and stored as an empty string."""
    return least(
        *(col(name).isNotNull() for name in schemas.STATUS_COLUMNS if name != "status")
    )


def to_history_rows(windows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Filter to storable windows and add ``processing_time``, truncated to the second."""
    processing_time = date_trunc(
        "second", timestamp_literal(now) if now else current_timestamp()
    )
    return (
        windows.filter(is_storable())
        .fillna({"status": ""})
        .withColumn("processing_time", processing_time)
    )


def _with_month_partition(windows: DataFrame) -> DataFrame:
    return windows.withColumn("yyyymm", month_key("window_start"))


class HistoryTable(EpochTable):
    """Log of all window revisions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            f"{schemas.HISTORY_SCHEMA}, epoch_id bigint, yyyymm int",
            ["yyyymm"],
            schemas.WINDOW_KEY,
        )

    def load(self, revisions: DataFrame) -> None:
        """Overwrite the table with revisions that already have a ``processing_time``."""
        self.rewrite(
            lambda _: _with_month_partition(revisions).withColumn("epoch_id", lit(None))
        )

    def write_epoch(
        self, updates: DataFrame, epoch: Epoch, now: datetime | None = None
    ) -> int:
        """Deduplicate a batch, append it idempotently and return the number of rejected rows."""
        if self.has_applied(epoch.label):
            return updates.filter(~is_storable()).count()

        def append_batch(batch: DataFrame) -> None:
            revisions = to_history_rows(
                batch.select(*schemas.STATUS_COLUMNS).distinct(), now
            )
            self.append(
                _with_month_partition(revisions).withColumn(
                    "epoch_id", lit(epoch.number)
                ),
                epoch.label,
            )

        rejected_count = write_and_count(append_batch, updates, ~is_storable())
        if rejected_count:
            log.warning(
                "epoch %d: rejected %d rows that lack a required column",
                epoch.number,
                rejected_count,
            )
        return rejected_count

    def months_between(self, start: datetime | str, end: datetime | str) -> DataFrame:
        """Read the month partitions overlapping a range. Filtering on window times alone would not prune partitions."""
        return self.read().filter(
            col("yyyymm").between(
                month_key(timestamp_literal(start)), month_key(timestamp_literal(end))
            )
        )

    def backfill(
        self,
        windows: DataFrame,
        start: datetime | str,
        end: datetime | str,
        now: datetime | None = None,
    ) -> None:
        """Replace all rows whose ``window_start`` is in ``[start, end)`` with the given windows in that range."""
        self.recover()
        in_range = starts_in_range(start, end)
        new_rows = materialise(
            _with_month_partition(to_history_rows(windows.filter(in_range), now))
        )
        stale_rows = self.months_between(start, end).filter(in_range)
        self.rewrite(
            lambda existing_rows: existing_rows.filter(~in_range).unionByName(
                new_rows, allowMissingColumns=True
            ),
            self.partitions_of(
                stale_rows.unionByName(new_rows, allowMissingColumns=True)
            ),
        )

    def expire(self, run_date: date, retention_months: int = RETENTION_MONTHS) -> None:
        """Delete rows past the retention period. Only partitions containing expired rows are rewritten."""
        self.recover()
        is_expired = history.is_expired(run_date, retention_months)
        cutoff_month = month_key(add_months(lit(run_date), -retention_months))
        affected_partitions = self.partitions_of(
            self.read().filter((col("yyyymm") <= cutoff_month) & is_expired)
        )
        if affected_partitions:
            self.rewrite(
                lambda df: df.filter((col("yyyymm") >= cutoff_month) & ~is_expired),
                affected_partitions,
            )


def starts_in_range(start: datetime | str, end: datetime | str) -> Column:
    return (col("window_start") >= timestamp_literal(start)) & (
        col("window_start") < timestamp_literal(end)
    )


class WindowTable(ParquetTable):
    """History deduplicated to one row per window.

    ``revisions`` is the number of revision log rows collapsed into each row. ``action`` is 'kept' after a load,
    and 'updated' or 'inserted' for rows written by a merge.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{schemas.HISTORY_SCHEMA}, revisions bigint, action string, yyyymm int"
        )
        super().__init__(spark, path, schema, ["yyyymm"], schemas.WINDOW_KEY)

    def load(self, revisions: DataFrame) -> None:
        """Overwrite the table with the latest revision of each window."""
        self.rewrite(
            lambda _: _with_month_partition(
                history.latest_revisions(revisions)
            ).withColumn("action", lit("kept"))
        )

    def merge(self, updates: DataFrame, now: datetime | None = None) -> None:
        """Upsert the storable update with the highest ``epoch_id`` for each window."""
        order_columns = ("epoch_id", *history.REVISION_ORDER[1:], "processing_time")
        latest_updates = materialise(
            _with_month_partition(
                get_latest_windows(
                    to_history_rows(updates, now), schemas.WINDOW_KEY, order_columns
                )
            )
        )
        join_keys = list(schemas.WINDOW_KEY)

        def upsert(existing_rows: DataFrame) -> DataFrame:
            action = when(col("revisions").isNull(), "inserted").otherwise("updated")
            upserted_rows = latest_updates.drop("epoch_id").join(
                existing_rows.select(*join_keys, "revisions"), join_keys, "left"
            )
            upserted_rows = upserted_rows.withColumns(
                {"action": action, "revisions": zeroifnull("revisions")}
            )
            return existing_rows.join(latest_updates, join_keys, "anti").unionByName(
                upserted_rows
            )

        self.rewrite(upsert, self.partitions_of(latest_updates))
