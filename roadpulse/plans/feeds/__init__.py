"""Plans for the ping feeds: ingestion, cleaning, publishing and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from roadpulse import schemas
from roadpulse.operators import quality, sketches
from roadpulse.operators.cleaning import clean
from roadpulse.plans.inputs import Inputs
from roadpulse.session import new_scratch_path
from roadpulse.sinks.publish import publish, with_received_micros
from roadpulse.sinks.triage import QuarantineSink
from roadpulse.sources.formats import (
    PING_COLUMNS,
    SCHEMA_FILES,
    AvroFormat,
    AvroVersions,
    JsonFormat,
    MessageFormat,
)
from roadpulse.sources.topics import FolderTopic


def _map_topics(
    inputs: Inputs, transform: Callable[[DataFrame, MessageFormat], DataFrame]
) -> dict[str, DataFrame]:
    formats = {"avro": AvroFormat.from_file(), "json": JsonFormat()}
    return {
        topic: transform(inputs.table(f"{topic}_messages"), wire_format)
        for topic, wire_format in formats.items()
    }


def _union_topics(topics: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("topic", lit(topic)) for topic, df in topics.items()),
    )


def avro_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    schema_file: str | None = None,
    framing: str = "framed",
) -> DataFrame:
    """Decode the Avro topic into a typed table of pings, dropping undecodable messages.

    Returns one row per message with a complete record, including its partition and offset. Raw values are preserved,
    so the result can be reprocessed with different cleaning rules.
    """
    pings = AvroFormat.from_file(schema_file, framing).decode(
        Inputs(spark, data_dir).table("avro_messages")
    )
    return pings.select("msg_partition", "msg_offset", *PING_COLUMNS.values())


def avro_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    *,
    schema_files: Mapping[int | str, str] = SCHEMA_FILES,
) -> DataFrame:
    """Publish the stored pings with the latest Avro schema, and read them together with the older Avro topic.

    Returns one row per decodable message, with its schema ``version`` and raw bytes. The second packaged schema
    makes every field nullable and adds the arrival time, so no ping is rejected.
    """
    inputs = Inputs(spark, data_dir)
    wire_format = AvroVersions(schema_files)
    upgraded_topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish(
        with_received_micros(inputs.table("pings")),
        upgraded_topic,
        wire_format.versions[-1],
    )
    pings = wire_format.decode(
        upgraded_topic.read(spark).unionByName(inputs.table("avro_messages"))
    )
    fields = (PING_COLUMNS.get(name, name) for name in wire_format.field_types())
    return pings.select(
        "version", lower(F.hex("msg_value")).alias("value_hex"), *fields
    )


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON topic into a typed table of pings, dropping undecodable messages.

    Returns one row per message that is a single JSON object, including its partition and offset. A missing or wrongly
    typed field becomes null without affecting the other fields.
    """
    pings = JsonFormat().decode(Inputs(spark, data_dir).table("json_messages"))
    return pings.select("msg_partition", "msg_offset", *PING_COLUMNS.values())


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pings with parsed timestamps and normalised types, dropping incomplete records.

    Duplicates, NaN and out-of-range values are kept: each downstream job applies its own filters.
    """
    return Inputs(spark, data_dir).clean_pings.select(
        *schemas.READING_COLUMNS, "segment_id_actual", "received_at"
    )


def publish_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored pings as framed Avro messages keyed by vehicle, and return their bytes as hex.

    Returns one row per message read back from the topic. Pings with a missing field are skipped and their count is
    logged. All messages for a vehicle go to the same partition.
    """
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish(Inputs(spark, data_dir).table("pings"), topic, AvroFormat.from_file())
    return topic.read(spark).select(
        lower(F.hex("msg_key")).alias("key_hex"),
        lower(F.hex("msg_value")).alias("value_hex"),
        "msg_partition",
    )


def corrupt_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both topics into clean pings and quarantined messages, and return the latter with rejection reasons.

    The reason is 'empty', 'undecodable', 'bad_time' or 'missing_field'. The raw payload is kept so that a message can
    be replayed once its producer is fixed.
    """
    sink = QuarantineSink(spark, new_scratch_path(spark, "triage"))
    sink.load(_union_topics(_map_topics(Inputs(spark, data_dir), quality.triage)))
    value_hex = lower(F.hex("msg_value")).alias("value_hex")
    return sink.quarantine.read().select(
        "topic", "msg_partition", "msg_offset", "reason", value_hex
    )


def merge_ping_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both topics and the stored pings, and write them as one deduplicated table.

    Returns one row per distinct clean reading, with its number of occurrences in each feed.
    """
    inputs = Inputs(spark, data_dir)
    path = new_scratch_path(spark, "merged")
    topics = _map_topics(
        inputs, lambda messages, wire_format: clean(wire_format.decode(messages))
    )
    merged = quality.merge_feeds({**topics, "table": inputs.clean_pings})
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic, which the streaming jobs silently skip.

    Returns one row per gap in a partition's offsets. The arrival times on either side show when the data was lost.
    """
    return quality.find_missing_offset_ranges(
        _union_topics(
            _map_topics(Inputs(spark, data_dir), lambda messages, _: messages)
        )
    )


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ping counts by outcome: dropped (by reason), unmatched or counted.

    The four outcomes sum to ``received``. Implausible speeds and missing ids are counted separately.
    """
    inputs = Inputs(spark, data_dir)
    return quality.count_hourly_outcomes(inputs.table("pings"), inputs.roads)


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_seconds: tuple[int, ...] = (30, 60, 120, 300, 900, 3600),
) -> DataFrame:
    """Count the matched pings that each candidate watermark delay would drop as late.

    Returns one row per delay. A ping's lateness is how far it lags the maximum event time seen before it arrived.
    """
    return quality.sweep_allowed_lateness(
        Inputs(spark, data_dir).matched_pings, delays_seconds
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: trackers and shared ids that send a disproportionate share of pings.

    Returns one row per id that sent at least ``min_share`` of all raw pings that have an id.
    """
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir).table("pings"), min_share
    )
