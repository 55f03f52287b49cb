"""Road state in an external key-value store, written and read by key from the executors."""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat, lit

from roadpulse import schemas
from roadpulse.operators import state
from roadpulse.session import register_pickle_by_value
from roadpulse.sinks.epochs import Epoch

register_pickle_by_value(__name__)

_LOCK_TIMEOUT_SECONDS = 3600


class KeyValueClient(Protocol):
    """Client interface for a key-value store. Writes are atomic per key, and missing keys read as None."""

    def mset(self, entries: Mapping[str, str]) -> object: ...

    def mget(self, keys: Sequence[str]) -> Sequence[str | bytes | None]: ...

    def close(self) -> object: ...


class FolderClient:
    """Key-value client backed by a SQLite file. Its folder must be mounted on every executor and support file locks.

    Each call runs in one transaction, so multi-key writes are atomic. Concurrent writes are serialised per call.
    """

    def __init__(self, path: str) -> None:
        self._file = Path(path, "entries.sqlite")

    def mset(self, entries: Mapping[str, str]) -> None:
        self._file.parent.mkdir(parents=True, exist_ok=True)
        # Store keys as bytes so comparisons are sensitive to case, whitespace and Unicode normalisation form.
        encoded = [(key.encode(), value.encode()) for key, value in entries.items()]
        with self._transaction() as conn:
            conn.executemany("INSERT OR REPLACE INTO entries VALUES (?, ?)", encoded)

    def mget(self, keys: Sequence[str]) -> list[bytes | None]:
        if not self._file.exists():
            return [None] * len(keys)
        lookup_query = "SELECT (SELECT value FROM entries WHERE key = ?)"
        with self._transaction() as conn:
            return [
                conn.execute(lookup_query, (key.encode(),)).fetchone()[0]
                for key in keys
            ]

    def close(self) -> None:
        """No-op: connections are closed after each call."""

    @contextmanager
    def _transaction(self) -> Iterator[sqlite3.Connection]:
        with closing(
            sqlite3.connect(self._file, timeout=_LOCK_TIMEOUT_SECONDS)
        ) as conn, conn:
            conn.execute(
                "CREATE TABLE IF NOT EXISTS entries (key BLOB PRIMARY KEY, value BLOB) WITHOUT ROWID"
            )
            conn.execute("BEGIN")
            yield conn


@dataclass(frozen=True)
class KeyValueState:
    """Road state in a key-value store.

    ``connect`` opens one client per task. Keys are never deleted, so readers see either the old or the new value.
    """

    connect: Callable[[], KeyValueClient]
    entries_per_call: int = 1000

    def load(self, entries: DataFrame) -> None:
        """Upsert the given entries, leaving other keys unchanged. Entries with a null key or value are skipped."""
        connect = self.connect
        entries_per_call = self.entries_per_call

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(connect()) as client:
                while chunk := dict(islice(rows, entries_per_call)):
                    client.mset(chunk)

        entries.select("state_key", "state_value").dropna().foreachPartition(
            write_partition
        )

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        """Upsert the latest window for each road segment in the micro-batch. Retries are idempotent."""
        self.load(state.encode(state.get_latest_windows(updates)))

    def entries(self, segments: DataFrame) -> DataFrame:
        """Look up the entries for the given segments. The store is queried each time the result is evaluated."""
        connect = self.connect
        entries_per_call = self.entries_per_call

        def fetch_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    for start in range(0, len(batch), entries_per_call):
                        key_batch = batch.slice(start, entries_per_call)
                        values = pa.array(
                            client.mget(key_batch["state_key"].to_pylist()), pa.binary()
                        )
                        yield key_batch.append_column(
                            "state_value", values.view(pa.string())
                        )

        keys_df = segments.select(
            concat(lit(state.KEY_PREFIX), "segment_id").alias("state_key")
        )
        return keys_df.mapInArrow(fetch_values, schemas.STATE_ENTRY_SCHEMA).dropna()
