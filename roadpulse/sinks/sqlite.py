"""A table in a SQLite file, written and read from the executors without a server."""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_TASK = 100_000
_FETCH_SIZE = 10_000
_LOCK_TIMEOUT_SECONDS = 3600
_SPARK_TO_SQLITE_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "bigint": "INTEGER",
    "double": "REAL",
}


def _connect(uri: str, *, create: bool = False) -> closing[sqlite3.Connection]:
    # A task that cannot access the file must fail rather than create a separate database.
    return closing(
        sqlite3.connect(
            f"{uri}?mode={'rwc' if create else 'rw'}",
            timeout=_LOCK_TIMEOUT_SECONDS,
            uri=True,
        )
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_python_list(column: pa.Array) -> list:
    # Converting via NumPy is much faster, but coerces integers to floats if the column contains nulls.
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


@dataclass(frozen=True)
class SqliteTable:
    """An append-only SQLite table with an index on the column named by ``indexed``.

    The file must be on a file system that is mounted on every executor and supports locking across them.
    """

    path: str
    name: str
    schema: str
    indexed: str

    def append(self, df: DataFrame) -> None:
        """Create the table if it does not exist, then insert the rows in one transaction per task."""
        uri = self._uri()
        table = _quote_identifier(self.name)
        schema = StructType.fromDDL(self.schema)
        column_defs = ", ".join(
            f"{field.name} {_SPARK_TO_SQLITE_TYPES[field.dataType.simpleString()]}"
            for field in schema
        )
        column_names = ", ".join(schema.names)
        placeholders = ", ".join("?" * len(schema))
        with _connect(uri, create=True) as conn:
            index = _quote_identifier(f"{self.name}_by_{self.indexed}")
            conn.execute(f"CREATE TABLE IF NOT EXISTS {table} ({column_defs})")
            conn.execute(
                f"CREATE INDEX IF NOT EXISTS {index} ON {table} ({self.indexed})"
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect(uri) as conn, conn:
                # SQLite allows one writer at a time, so tasks stage rows in parallel and lock only for the final copy.
                conn.execute(f"CREATE TEMP TABLE staged ({column_defs})")
                for batch in batches:
                    values = zip(*map(_to_python_list, batch.columns))
                    conn.executemany(
                        f"INSERT INTO temp.staged VALUES ({placeholders})", values
                    )
                conn.execute(
                    f"INSERT INTO main.{table} ({column_names}) SELECT * FROM temp.staged"
                )
            return iter(())

        df.select(*schema.names).mapInArrow(write_partition, schema).write.format(
            "noop"
        ).mode("append").save()

    def read(
        self, spark: SparkSession, condition: str = "TRUE", **filters: str
    ) -> DataFrame:
        """Read the rows matching a SQL condition and the equality filters. Each task queries one rowid range."""
        uri = self._uri()
        schema = StructType.fromDDL(self.schema)
        stride = ROWS_PER_TASK
        arrow_schema = to_arrow_schema(schema)
        conditions = [
            "rowid >= ? AND rowid < ?",
            f"({condition})",
            *(f"{name} = ?" for name in filters),
        ]
        query = f"SELECT {', '.join(schema.names)} FROM {_quote_identifier(self.name)} WHERE {' AND '.join(conditions)}"
        lower_bound, upper_bound = self._row_ids(filters.get(self.indexed))
        if lower_bound == upper_bound:
            return spark.createDataFrame(arrow_schema.empty_table(), schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect(uri) as conn:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    cursor = conn.execute(
                        query,
                        (start, min(start + stride, upper_bound), *filters.values()),
                    )
                    while chunk := cursor.fetchmany(_FETCH_SIZE):
                        yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        num_partitions = math.ceil((upper_bound - lower_bound) / stride)
        # Spark estimates the result size from the range. A range of only the start IDs would get any table broadcast.
        row_ids = spark.range(
            lower_bound,
            lower_bound + num_partitions * stride,
            numPartitions=num_partitions,
        )
        return row_ids.where((col("id") - lower_bound) % stride == 0).mapInArrow(
            read_partition, schema
        )

    def _row_ids(self, indexed_value: str | None) -> tuple[int, int]:
        """Return the half-open rowid range covering all rows, or those with the given value in the indexed column."""
        source_sql = _quote_identifier(self.name) + (
            "" if indexed_value is None else f" WHERE {self.indexed} = :value"
        )
        with _connect(self._uri()) as conn:
            query = f"SELECT (SELECT min(rowid) FROM {source_sql}), (SELECT max(rowid) + 1 FROM {source_sql})"
            lower_bound, upper_bound = conn.execute(
                query, {"value": indexed_value}
            ).fetchone()
        return lower_bound or 0, upper_bound or 0

    def _uri(self) -> str:
        return Path(self.path).absolute().as_uri()
