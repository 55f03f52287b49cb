"""Console sink for inspecting a job's output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadpulse.sinks.epochs import Epoch


@dataclass(frozen=True)
class ConsolePreview:
    """Sink that prints the first rows of each batch without truncating values."""

    rows: int = 50

    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> None:
        print(f"Batch {epoch.number}")
        updates.show(self.rows, truncate=False)
