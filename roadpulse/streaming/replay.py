"""Replay a stored table as a stream with caller-defined micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadpulse.files import WorkFolder
from roadpulse.session import new_scratch_path


class StreamReplay:
    """Partitions rows by batch ID and feeds each partition to a file stream as one micro-batch.

    Each batch is staged as a directory with any number of files. A single move makes them all visible at once.
    """

    def __init__(self, df: DataFrame, batch_id: Column) -> None:
        self._rows = df
        self._folder = WorkFolder(
            df.sparkSession, new_scratch_path(df.sparkSession, "replay")
        )
        batched_df = df.withColumn("delivery", batch_id.cast("long"))
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")
        self._folder.create("delivered")

    def waiting(self) -> list[int]:
        """Return the IDs of the pending batches in ascending order."""
        partition_dirs = {
            file.split("/")[1] for file in self._folder.data_files("waiting")
        }
        return sorted(
            int(partition_dir.removeprefix("delivery="))
            for partition_dir in partition_dirs
        )

    def stream(self) -> DataFrame:
        reader = self._rows.sparkSession.readStream.schema(
            self._rows.drop("delivery").schema
        )
        return reader.parquet(
            f"{self._folder.path}/delivered", recursiveFileLookup=True
        )

    def deliver(self, batch_id: int) -> None:
        """Make a batch visible to the stream. This is a no-op if the batch has no rows."""
        if self._folder.exists(f"waiting/delivery={batch_id}"):
            self._folder.move(f"waiting/delivery={batch_id}", f"delivered/{batch_id}")

    def play(self, query: StreamingQuery) -> None:
        """Feed the pending batches to a running query one at a time, then stop it and delete the replay files."""
        try:
            for batch_id in self.waiting():
                self.deliver(batch_id)
                # Wait twice: a file listing that started before the move can make the first call return early.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
            self.remove()

    def remove(self) -> None:
        self._folder.remove()
