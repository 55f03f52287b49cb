"""Route valid messages to the pings table and invalid ones to the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadpulse import schemas
from roadpulse.session import materialise
from roadpulse.sinks.table import ParquetTable


class QuarantineSink:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pings = ParquetTable(
            spark, f"{path}/pings", f"topic string, {schemas.LANDED_PING_SCHEMA}"
        )
        self.quarantine = ParquetTable(
            spark,
            f"{path}/quarantine",
            f"topic string, {schemas.MESSAGE_SCHEMA}, reason string",
        )

    def load(self, messages: DataFrame) -> None:
        """Overwrite both tables from messages with ``topic`` and ``reason`` columns. A null reason means valid."""
        is_invalid = col("reason").isNotNull()
        # Materialise so messages are decoded once for both tables. Keep the raw bytes only for invalid messages.
        raw_cols = {
            name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")
        }
        df = materialise(messages.withColumns(raw_cols))
        self.quarantine.rewrite(lambda _: df.filter(is_invalid))
        self.pings.rewrite(lambda _: df.filter(~is_invalid))
