"""Snapshot tables that can be overwritten atomically during concurrent reads."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.files import Folder, WorkFolder
from roadpulse.session import configure
from roadpulse.sinks.table import conform_to_schema

RETAINED_VERSIONS = 4

_POINTERS_DIR = "_pointers"


class SnapshotTable:
    """A single-writer Parquet table with one folder per version.

    Each version is written in full, then committed by a small pointer file of the same name. Readers follow the
    latest pointer, so they always see a complete version, even after a crash. Files are never moved, and a run
    deletes only versions it wrote itself, keeping the latest ``RETAINED_VERSIONS``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = schema
        self._written_here: deque[tuple[WorkFolder, WorkFolder]] = deque()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist yet."""
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder.path}/{v}" for v in self._versions()[-1:])
        )

    def exists(self) -> bool:
        return bool(self._versions())

    def has_applied(self, label: str | None) -> bool:
        """Return whether the latest commit has this label. A stream only ever retries its last micro-batch."""
        return bool(label) and any(
            self.folder.read_text(f"{_POINTERS_DIR}/{v}") == label
            for v in self._versions()[-1:]
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> None:
        """Apply ``transform`` to the current snapshot and commit the result as a new version."""
        if self.has_applied(label):
            return
        version_number = (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )
        version = f"{version_number:012d}-{uuid.uuid4().hex[:8]}"
        data, pointer = (
            WorkFolder(self.spark, f"{self.folder.path}/{prefix}{version}")
            for prefix in ("", f"{_POINTERS_DIR}/")
        )
        conform_to_schema(transform(self.read()), self.schema).write.parquet(
            data.path, compression="zstd"
        )
        self.folder.write_text(f"{_POINTERS_DIR}/{version}", label or "")
        self._written_here.append((pointer, data))
        if len(self._written_here) > RETAINED_VERSIONS:
            for expired in self._written_here.popleft():
                expired.remove()

    def _versions(self) -> list[str]:
        return self.folder.names(_POINTERS_DIR)
