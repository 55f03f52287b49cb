"""Jobs on raw message topics: landing a backlog and reconciling one topic against another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
)

from roadpulse import schemas
from roadpulse.functions.times import DAY, MINUTE, period_offset_micros
from roadpulse.operators.cleaning import clean, has_vehicle_id
from roadpulse.rules import DEFAULT_RULES
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.table import ParquetTable
from roadpulse.sources.formats import MessageFormat
from roadpulse.streaming.runner import EndOfInput

PAIR_SCHEMA = (
    "vehicle_id string, event_time timestamp, json_partition int, json_offset bigint, avro_partition int, "
    "avro_offset bigint, same_reading boolean"
)
_DATE_SALT_BUCKETS = 16


class LandingSink:
    """Writes the cleaned pings and offset statistics of each message batch exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, wire_format: MessageFormat
    ) -> None:
        self.wire_format = wire_format
        self.pings = ParquetTable(spark, f"{path}/pings", schemas.LANDED_PING_SCHEMA)
        stats_schema = "batch_id bigint, msg_partition int, messages bigint, first_offset bigint, last_offset bigint"
        self.batches = ParquetTable(spark, f"{path}/batches", stats_schema)

    def write_epoch(self, messages: DataFrame, epoch: Epoch) -> None:
        self.pings.append(clean(self.wire_format.decode(messages)), epoch.label)
        offset_stats = messages.groupBy("msg_partition").agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.batches.append(
            offset_stats.withColumn("batch_id", lit(epoch.number)), epoch.label
        )

    def report(self) -> DataFrame:
        """Return each partition's offset range and consumed and landed counts, plus the largest batch size."""
        batches = self.batches.read()
        max_batch_size = (
            batches.groupBy("batch_id")
            .agg(F.sum("messages").alias("size"))
            .agg(F.max("size"))
            .scalar()
        )
        offset_stats = batches.groupBy("msg_partition").agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        landed_counts = (
            self.pings.read()
            .groupBy("msg_partition")
            .agg(count("*").alias("landed_pings"))
        )
        partition_stats = offset_stats.join(
            landed_counts, "msg_partition", "left"
        ).fillna({"landed_pings": 0})
        return partition_stats.withColumn("largest_batch", max_batch_size)


def join_topics(
    json_pings: DataFrame,
    avro_pings: DataFrame,
    end: EndOfInput,
    lateness_seconds: int = DEFAULT_RULES.lateness_seconds,
    tolerance_seconds: int = 2 * MINUTE,
) -> DataFrame:
    """Left join cleaned JSON pings to Avro pings on vehicle and event time, within an arrival time tolerance.

    Spark evicts a message from state once the arrival time watermark rules out any further match.
    Unmatched JSON pings are emitted at that point.
    """

    # A shared vehicle ID with date-only timestamps has one join key for the whole day, so salt it to avoid skew.
    salt_buckets = when(
        period_offset_micros("event_time", DAY) == 0, _DATE_SALT_BUCKETS
    ).otherwise(1)
    hashed_salt = pmod(F.hash("msg_offset"), salt_buckets)
    exploded_salt = explode(sequence(lit(0), salt_buckets - 1))

    def prepare_join_side(pings: DataFrame, alias: str, salt: Column) -> DataFrame:
        salted = pings.filter(has_vehicle_id()).select(
            *schemas.READING_COLUMNS,
            "received_at",
            "msg_partition",
            "msg_offset",
            salt.alias("salt"),
        )
        sentinel_keys = {
            "vehicle_id": lit(""),
            "event_time": timestamp_seconds(lit(0)),
            "salt": lit(0),
        }
        return end.watermark(
            salted, "received_at", lateness_seconds, **sentinel_keys
        ).alias(alias)

    def columns_match(*columns: str) -> Column:
        return least(*(col(f"json.{name}") == col(f"avro.{name}") for name in columns))

    arrival_time = col("json.received_at")
    tolerance = expr(f"INTERVAL {tolerance_seconds} SECONDS")
    join_condition = (
        (col("json.vehicle_id") == col("avro.vehicle_id"))
        & (col("json.event_time") == col("avro.event_time"))
        & (col("json.salt") == col("avro.salt"))
        & col("avro.received_at").between(
            arrival_time - tolerance, arrival_time + tolerance
        )
    )
    return (
        prepare_join_side(json_pings, "json", hashed_salt)
        .join(
            prepare_join_side(avro_pings, "avro", exploded_salt), join_condition, "left"
        )
        .select(
            "json.vehicle_id",
            "json.event_time",
            col("json.msg_partition").alias("json_partition"),
            col("json.msg_offset").alias("json_offset"),
            col("avro.msg_partition").alias("avro_partition"),
            col("avro.msg_offset").alias("avro_offset"),
            columns_match("latitude", "longitude", "speed").alias("same_reading"),
        )
    )
