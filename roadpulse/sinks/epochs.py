"""Epochs (batches of window updates) and the sink interface for writing them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Epoch:
    """Identifies a batch by feed and number. Both are needed because numbering restarts with each new checkpoint."""

    number: int
    feed: str = "updates"

    @property
    def label(self) -> str:
        return f"{self.feed}-{self.number}"


class EpochSink(Protocol):
    def write_epoch(self, updates: DataFrame, epoch: Epoch) -> object:
        """Write a batch containing the six status columns. Raise on failure."""


def iter_epochs(updates: DataFrame) -> Iterator[tuple[DataFrame, Epoch]]:
    """Yield each batch and its epoch in ascending ``epoch_id`` order. Only the IDs are collected to the driver."""
    for (epoch_id,) in sorted(updates.select("epoch_id").distinct().collect()):
        yield updates.filter(col("epoch_id") == epoch_id).drop("epoch_id"), Epoch(
            epoch_id
        )
