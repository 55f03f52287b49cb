"""Crash-safe, idempotent writes to a plain partitioned Parquet folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from roadpulse.files import Folder, WorkFolder
from roadpulse.session import configure
from roadpulse.sinks.epochs import Epoch

Partition = tuple[int, ...]

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_PENDING_COMMIT_FILE = "_pending.json"
_APPLIED_DIR = "_applied"
_REPLACED_DIR = "_replaced"

_KEY_GROUPS = 16


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(*_build_cast_expressions(schema))


@cache
def _build_cast_expressions(schema: str) -> tuple[str, ...]:
    return tuple(
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in StructType.fromDDL(schema)
    )


class ParquetTable:
    """A single-writer Parquet table with integer partition columns, compatible with any Parquet reader.

    Each write goes to a staging folder, and the file moves that commit it are recorded in a manifest before
    any are made. Once the manifest exists, ``read`` returns the complete new table even if files are still
    staged, and the next write completes any moves interrupted by a crash. A ``label`` acts as an idempotency
    key: a labelled write is applied only once.

    Files written by earlier runs are never deleted. Once replaced, they are archived under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._rewritten_here: set[str] = set()

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions. Return an empty DataFrame if the table does not exist yet.

        If a commit moves a file between this call and the evaluation of the DataFrame, the read fails and can be
        retried.
        """
        folders = self._folder_names(partitions)
        while True:
            manifest = self._pending()
            paths = (
                self._files_after(manifest, folders)
                if manifest
                else filter(self.folder.exists, folders)
            )
            df = self._read_files(list(paths), manifest.get("staged"))
            if self._pending() == manifest:
                return df

    def folder_of(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value:d}" for name, value in zip(self.partition_by, partition)
        )

    def replaced_files(self) -> tuple[str, int]:
        """Return the archive path for replaced files and their total size in bytes."""
        return f"{self.folder.path}/{_REPLACED_DIR}", self.folder.size(_REPLACED_DIR)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions in ``df``. Partitions are time periods, so the collected list is small."""
        return sorted(map(tuple, df.select(self.partition_by).distinct().collect()))

    def has_applied(self, label: str | None) -> bool:
        self.recover()
        return label is not None and self.folder.exists(f"{_APPLIED_DIR}/{label}")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if not self.has_applied(label):
            self._publish(self._distributed(df), [], label)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[Partition] | None = None,
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions (all by default) and overwrite them with the result."""
        if self.has_applied(label):
            return
        old_files = [
            file
            for name in self._folder_names(partitions)
            for file in self.folder.data_files(name)
        ]
        df = transform(self.read(partitions))
        if self.sort_by:
            # Bucket by key hash so each large file holds one bucket and single-key lookups can skip the other files.
            bucket = pmod(xxhash64(self.sort_by[0]), lit(_KEY_GROUPS))
            df = self._distributed(df.withColumn("key_group", bucket), "key_group")
        else:
            df = self._distributed(df)
        new_files = self._publish(df, old_files, label)
        self._rewritten_here = self._rewritten_here.difference(old_files).union(
            new_files
        )

    def recover(self) -> None:
        """Complete the remaining file moves of the pending commit, if any."""
        if manifest := self._pending():
            self.folder.move_remaining(manifest["moves"])
            self.folder.move(_PENDING_COMMIT_FILE, manifest["receipt"])

    def _pending(self) -> dict:
        """Return the pending commit's manifest, or an empty dict if there is none."""
        try:
            return (
                json.loads(self.folder.read_text(_PENDING_COMMIT_FILE))
                if self.folder.exists(_PENDING_COMMIT_FILE)
                else {}
            )
        except Py4JJavaError:
            if self.folder.exists(_PENDING_COMMIT_FILE):
                raise
            return {}

    def _files_after(self, manifest: dict, folders: Sequence[str]) -> Iterator[str]:
        """Yield the current path of each file that ``folders`` will contain once the pending commit completes."""
        affected_paths = {path for move in manifest["moves"] for path in move}
        yield from (
            file
            for name in folders
            for file in self.folder.data_files(name)
            if file not in affected_paths
        )
        prefixes = tuple(f"{name}/" if name else "" for name in folders)
        for source, target in manifest["moves"]:
            if source.startswith(_STAGING_DIR) and target.startswith(prefixes):
                yield source if self.folder.exists(source) else target

    def _read_files(
        self, relative_paths: Sequence[str], staging_dir: str | None
    ) -> DataFrame:
        """Read the given paths. Staged files need a separate ``basePath`` for partition discovery."""
        by_base: dict[str, list[str]] = {}
        for path in relative_paths:
            by_base.setdefault(
                staging_dir if path.startswith(_STAGING_DIR) else "", []
            ).append(f"{self.folder.path}/{path}")
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", f"{self.folder.path}/{base}")
            .parquet(*paths)
            for base, paths in by_base.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.read.schema(self.schema).parquet()
        )

    def _folder_names(self, partitions: Sequence[Partition] | None) -> list[str]:
        return [""] if partitions is None else list(map(self.folder_of, partitions))

    def _distributed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Rebalance so that small partitions produce one file and large ones are split across tasks."""
        return (
            df.hint("rebalance", *self.partition_by, *extra_cols)
            if self.partition_by
            else df
        )

    def _publish(
        self, df: DataFrame, old_files: Sequence[str], label: str | None
    ) -> list[str]:
        commit_id = uuid.uuid4().hex
        staging_dir = f"{_STAGING_DIR}/{commit_id}"
        work_folder = WorkFolder(self.spark, f"{self.folder.path}/{staging_dir}")
        df = conform_to_schema(df, self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.parquet(
            work_folder.path, partitionBy=self.partition_by, compression="zstd"
        )

        new_files = list(work_folder.data_files())
        moves = [
            (
                file,
                (
                    f"{staging_dir}/{file}"
                    if file in self._rewritten_here
                    else f"{_REPLACED_DIR}/{commit_id}/{file}"
                ),
            )
            for file in old_files
        ]
        moves += [(f"{staging_dir}/{file}", file) for file in new_files]
        marker = (
            f"{_APPLIED_DIR}/{label}"
            if label
            else f"{staging_dir}/{_PENDING_COMMIT_FILE}"
        )
        self.folder.write_text(
            _PENDING_COMMIT_FILE,
            json.dumps({"staged": staging_dir, "moves": moves, "receipt": marker}),
        )
        self.recover()
        work_folder.remove()
        return new_files


class EpochTable(ParquetTable):
    """A table that writes each micro-batch exactly once. Appends by default; subclasses may override this."""

    def write_epoch(self, df: DataFrame, epoch: Epoch) -> None:
        self.append(df, epoch.label)
