"""Publish a table of pings as messages, to feed or replay the streaming jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros

from roadpulse.session import write_and_count
from roadpulse.sources.formats import AvroFormat
from roadpulse.sources.topics import FolderTopic, KafkaTopic

log = logging.getLogger(__name__)

TOPIC_PARTITIONS = 3


def with_received_micros(pings: DataFrame) -> DataFrame:
    """Add the arrival time in epoch microseconds, as used by newer schema versions."""
    return pings.withColumn("received_micros", unix_micros("received_at"))


def publish(
    pings: DataFrame,
    topic: FolderTopic | KafkaTopic,
    wire_format: AvroFormat,
    partitions: int = TOPIC_PARTITIONS,
) -> int:
    """Publish pings unmodified, keyed by vehicle ID, and return the number rejected for missing required fields."""

    def write_messages(df: DataFrame) -> None:
        key = col("vehicle_id").cast("binary")
        partition = pmod(F.hash("vehicle_id"), lit(partitions))
        messages = wire_format.encode(df.filter(wire_format.is_encodable()))
        topic.write(
            messages.select(
                key.alias("msg_key"),
                "msg_value",
                partition.alias("msg_partition"),
                "received_at",
            )
        )

    rejected_count = write_and_count(write_messages, pings, ~wire_format.is_encodable())
    if rejected_count:
        log.warning("rejected %d pings that lack a required field", rejected_count)
    return rejected_count
