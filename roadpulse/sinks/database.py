"""History sinks backed by a SQL database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from roadpulse import schemas
from roadpulse.files import WorkFolder
from roadpulse.functions.numbers import is_finite
from roadpulse.functions.times import as_utc
from roadpulse.session import (
    configure,
    materialise,
    release_materialised,
    new_scratch_path,
)
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.history import to_history_rows
from roadpulse.sinks.sqlite import SqliteTable

_TIMESTAMP_TO_MICROS_COLUMNS = {
    "window_start": "start_micros",
    "window_end": "end_micros",
    "processing_time": "stored_micros",
}
# By default Spark would create these as CLOB columns, which some databases cannot compare.
_TEXT_COLUMN_TYPES = "batch VARCHAR(200), segment_id VARCHAR(4000), status VARCHAR(4000), odd_speed VARCHAR(10)"
_DEFAULT_OPTIONS = {
    "createTableColumnTypes": _TEXT_COLUMN_TYPES,
    "numPartitions": "4",
    "batchsize": "10000",
}
_SQLITE_PREFIX = "sqlite:"
_STORAGE_SCHEMA = (
    "batch string, segment_id string, start_micros bigint, end_micros bigint, stored_micros bigint, "
    "avg_speed double, odd_speed string, vehicle_count int, status string, copy_no bigint"
)


class SqlHistory(ABC):
    """A SQL table of window revisions, created on first write.

    Only portable types are used: timestamps are stored as Unix microseconds, and non-finite speeds as text in
    ``odd_speed``. Each row records its ``batch``, and ``copy_no`` distinguishes duplicates within a batch. This makes
    writes idempotent: retrying a batch after a complete or partial write inserts only the missing rows.
    """

    def load(self, revisions: DataFrame, label: str = "initial") -> None:
        """Insert revisions that already have a ``processing_time``, keeping duplicates. Idempotent per label."""
        self._add(revisions.select(*schemas.HISTORY_COLUMNS), label)

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        """Deduplicate a batch and insert it idempotently, dropping rows with nulls in required columns."""
        self._add(
            to_history_rows(updates.select(*schemas.STATUS_COLUMNS).distinct()),
            epoch.label,
            "stored_micros",
        )

    def read(
        self,
        spark: SparkSession,
        start: datetime | str | None = None,
        end: datetime | str | None = None,
        segment_id: str | None = None,
    ) -> DataFrame:
        """Read revisions, optionally filtered by window start range and by road.

        Filters are pushed down to the database, and a time range is read in parallel by multiple tasks.
        """
        time_range = (
            (_to_epoch_micros(start), _to_epoch_micros(end)) if start and end else None
        )
        if segment_id:
            rows = self._stored(spark, time_range, segment_id=segment_id)
            # The database may ignore case or trailing spaces, so recheck with a predicate Spark cannot push down.
            rows = rows.filter(array_contains(array("segment_id"), segment_id))
        else:
            rows = self._stored(spark, time_range)
        speed = coalesce(
            col("odd_speed").try_cast("float"), col("avg_speed").cast("float")
        )
        decoded_columns = {
            name: timestamp_micros(micros_col)
            for name, micros_col in _TIMESTAMP_TO_MICROS_COLUMNS.items()
        } | {"avg_speed": speed}
        # Deduplicate because a task lost just after committing is retried and inserts the same rows again.
        return (
            rows.distinct()
            .withColumns(decoded_columns)
            .select(*schemas.HISTORY_COLUMNS)
        )

    @abstractmethod
    def _stored(
        self,
        spark: SparkSession,
        time_range: tuple[int, int] | None = None,
        **filters: str,
    ) -> DataFrame:
        """Read rows in the storage schema that match a time range (Unix microseconds) and equality filters."""

    @abstractmethod
    def _insert(self, rows: DataFrame) -> None:
        """Insert rows, creating the table if it does not exist. Raise on failure."""

    def _add(
        self, revisions: DataFrame, label: str, *nondeterministic_columns: str
    ) -> None:
        has_finite_speed = is_finite("avg_speed")
        rows = (
            revisions.groupBy(*schemas.HISTORY_COLUMNS)
            .count()
            .select(
                lit(label).alias("batch"),
                "segment_id",
                *(
                    unix_micros(name).alias(micros_col)
                    for name, micros_col in _TIMESTAMP_TO_MICROS_COLUMNS.items()
                ),
                when(has_finite_speed, col("avg_speed").cast("double"))
                .otherwise(0.0)
                .alias("avg_speed"),
                when(has_finite_speed, "")
                .otherwise(col("avg_speed").cast("string"))
                .alias("odd_speed"),
                "vehicle_count",
                "status",
                explode(sequence(lit(1), "count")).alias("copy_no"),
            )
        )
        self._insert(rows.limit(0))
        existing_rows = self._stored(rows.sparkSession, batch=label)
        # Materialise the anti join first, because inserting into the table it reads would change its result.
        missing_rows = materialise(
            rows.join(
                existing_rows, rows.drop(*nondeterministic_columns).columns, "anti"
            )
        )
        self._insert(missing_rows)
        release_materialised(missing_rows)


@dataclass(frozen=True)
class JdbcHistory(SqlHistory):
    """History table accessed over JDBC. ``options`` are passed to Spark's JDBC data source."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _stored(
        self,
        spark: SparkSession,
        time_range: tuple[int, int] | None = None,
        **filters: str,
    ) -> DataFrame:
        options = {**_DEFAULT_OPTIONS, **self.options}
        if time_range:
            options |= {
                "partitionColumn": "start_micros",
                "lowerBound": str(time_range[0]),
                "upperBound": str(max(time_range)),
            }
        rows = (
            configure(spark)
            .read.jdbc(self.url, self.table, properties=options)
            .filter(_time_range_predicate(time_range))
        )
        for name, value in filters.items():
            rows = rows.filter(col(name) == value)
        return rows

    def _insert(self, rows: DataFrame) -> None:
        rows.write.jdbc(
            self.url, self.table, "append", {**_DEFAULT_OPTIONS, **self.options}
        )


@dataclass(frozen=True)
class SqliteHistory(SqlHistory):
    """History table in a SQLite file. The file system must support locking and be mounted on every executor."""

    path: str
    table: str

    def _stored(
        self,
        spark: SparkSession,
        time_range: tuple[int, int] | None = None,
        **filters: str,
    ) -> DataFrame:
        return self._table().read(
            configure(spark), _time_range_predicate(time_range), **filters
        )

    def _insert(self, rows: DataFrame) -> None:
        self._table().append(rows)

    def _table(self) -> SqliteTable:
        return SqliteTable(self.path, self.table, _STORAGE_SCHEMA, indexed="batch")


def _to_epoch_micros(timestamp: datetime | str) -> int:
    return (as_utc(timestamp) - as_utc("1970-01-01")) // timedelta(microseconds=1)


def _time_range_predicate(time_range: tuple[int, int] | None) -> str:
    if time_range is None:
        return "TRUE"
    lower_bound, upper_bound = time_range
    return f"start_micros >= {lower_bound} AND (start_micros <= {upper_bound} OR end_micros <= {upper_bound})"


def open_sql_history(
    url: str, table: str, jdbc_options: Mapping[str, str] | None = None
) -> SqlHistory:
    """Return the history table for a JDBC URL or a ``sqlite:PATH`` URL."""
    if url.startswith(_SQLITE_PREFIX):
        return SqliteHistory(url.removeprefix(_SQLITE_PREFIX), table)
    return JdbcHistory(url, table, jdbc_options or {})


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an empty database that needs no server and is dropped when the ``with`` block exits.

    Uses a SQLite file in the shared directory. If that is not on a mounted file system, falls back to an in-memory
    database, which works only in local mode.
    """
    folder = WorkFolder(spark, new_scratch_path(spark, "database"))
    path = folder.mounted_path()
    if path is None:
        with embedded_database(spark) as url:
            yield url
        return
    folder.create()
    try:
        yield f"{_SQLITE_PREFIX}{path}/history.db"
    finally:
        folder.remove()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of an empty in-memory Derby database that is dropped when the ``with`` block exits."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "executors cannot reach an embedded database; give the address of a shared one"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield f"{url};create=true"
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
