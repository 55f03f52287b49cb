"""Message topics backed by Kafka or a folder. Both read and write the same message columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from roadpulse import schemas
from roadpulse.files import Folder
from roadpulse.functions.times import timestamp_literal, period_number
from roadpulse.operators.ordered import SLICE_COLUMN, with_row_index
from roadpulse.session import (
    configure,
    materialise,
    overriding,
    release_materialised,
    ensure_deterministic,
)

STARTING_OFFSETS = ("earliest", "latest")
_SLICE_SECONDS = 10
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    brokers: str
    name: str
    start: str = "earliest"
    max_messages_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in STARTING_OFFSETS:
            raise ValueError(
                f"start must be one of {', '.join(STARTING_OFFSETS)}, not {self.start!r}"
            )

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. Offsets the broker has deleted are skipped without failing the job."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        # Topic partitions are few and skewed, so split their offset ranges across all cores.
        reader = configure(spark).readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def write(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        ).option("topic", self.name).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of Parquet files. Files written before ``since`` are skipped."""

    path: str
    since: datetime | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._recent(
            configure(spark)
            .read.schema(schemas.MESSAGE_SCHEMA)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = configure(spark).readStream.schema(schemas.MESSAGE_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self._recent(reader.parquet(self.path, recursiveFileLookup=True))

    def _recent(self, messages: DataFrame) -> DataFrame:
        if self.since is None:
            return messages
        return messages.filter(
            col("_metadata.file_modification_time") >= timestamp_literal(self.since)
        )

    def write(self, messages: DataFrame) -> None:
        """Append messages, assigning offsets in arrival order after each partition's last offset."""
        # Row indexing scans the input twice, but counts only by partition and arrival time, so values are encoded once.
        spark = messages.sparkSession
        incoming = ensure_deterministic(messages)
        existing = (
            self.read(spark)
            if Folder(spark, self.path).exists()
            else spark.read.schema(schemas.MESSAGE_SCHEMA).parquet()
        )
        # Materialise the offsets so Spark knows they are small and broadcasts them regardless of topic size.
        next_offsets = materialise(
            existing.groupBy("msg_partition").agg(
                (F.max("msg_offset") + 1).alias("next_offset")
            )
        )
        sliced = incoming.withColumn(
            SLICE_COLUMN, zeroifnull(period_number("received_at", _SLICE_SECONDS))
        )
        indexed = with_row_index(
            sliced, ["msg_partition"], ["received_at", "msg_value"], "position"
        )
        offset = zeroifnull("next_offset") + col("position")
        with_offsets = indexed.join(next_offsets, "msg_partition", "left").withColumn(
            "msg_offset", offset
        )
        # Default to smaller input splits because encoded messages are several times larger than their source rows.
        with overriding(
            spark,
            {
                _MAX_PARTITION_BYTES_KEY: spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
                or "32m"
            },
        ):
            with_offsets.select(existing.columns).write.parquet(
                self.path, mode="append"
            )
        release_materialised(incoming, next_offsets)
