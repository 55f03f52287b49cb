"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_FILE_MOVE_THREADS = 16


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._resolve("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def mounted_path(self) -> str | None:
        """Return the local file system path for use outside Spark, or None on HDFS or an object store."""
        uri = self._fs.makeQualified(self._resolve("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._resolve(rel_path))

    def create(self, rel_path: str = "") -> None:
        self._fs.mkdirs(self._resolve(rel_path))

    def data_files(self, rel_path: str = "") -> Iterator[str]:
        """Recursively yield the files under ``rel_path``, skipping hidden entries as Spark's readers do."""
        if not self.exists(rel_path):
            return
        for entry in self._fs.listStatus(self._resolve(rel_path)):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            child_path = f"{rel_path}/{name}" if rel_path else name
            if entry.isDirectory():
                yield from self.data_files(child_path)
            else:
                yield child_path

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted names directly under ``rel_path``, skipping hidden entries as Spark's readers do."""
        entries = (
            self._fs.listStatus(self._resolve(rel_path))
            if self.exists(rel_path)
            else ()
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def size(self, rel_path: str = "") -> int:
        """Return the total size of ``rel_path`` in bytes, including subdirectories."""
        return (
            self._fs.getContentSummary(self._resolve(rel_path)).getLength()
            if self.exists(rel_path)
            else 0
        )

    def move(self, source: str, target: str) -> None:
        destination = self._resolve(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._resolve(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def move_remaining(self, moves: Sequence[Sequence[str]]) -> None:
        """Apply each (source, target) move, skipping sources that no longer exist."""

        def move_batch(batch: Sequence[Sequence[str]]) -> None:
            for source, target in batch:
                if self.exists(source):
                    self.move(source, target)

        if len(moves) <= _FILE_MOVE_THREADS:
            move_batch(moves)
            return
        # Use threads because each move blocks on file system I/O, which includes a copy on object stores.
        with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
            list(
                pool.map(
                    move_batch,
                    (
                        moves[offset::_FILE_MOVE_THREADS]
                        for offset in range(_FILE_MOVE_THREADS)
                    ),
                )
            )

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, rel_path)


class WorkFolder(Folder):
    """A scratch directory created and owned by the current run, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._fs.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._resolve(""))
