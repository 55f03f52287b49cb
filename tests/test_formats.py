"""Wire formats and topics. All messages here, the corrupt ones too, are made up for the tests."""

import json
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds, udf

from roadpulse import schemas
from roadpulse.operators.quality import triage
from roadpulse.session import materialise
from roadpulse.sinks.publish import publish, with_received_micros
from roadpulse.sinks.triage import QuarantineSink
from roadpulse.sources.formats import PING_COLUMNS, AvroFormat, AvroVersions, JsonFormat
from roadpulse.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.made_up import (
    AVRO_FRAME_HEADER,
    INF,
    NAN,
    at,
    encode_avro_record,
    json_record,
    collect_sorted_rows,
    table,
)

EXTENDED_PING_SCHEMA = f"{schemas.PING_SCHEMA}, received_micros bigint"
PING = ("v1", "2024-01-01T00:00:10", 10.98, 106.75, 60.0, "segment_1")
# PING as encoded by the Avro Java library.
PING_BYTES = bytes.fromhex(
    "04763126323032342d30312d30315430303a30303a3130f6285c8fc2f525400000000000b05a400000000000004e40127365676d656e745f31"
)


def make_messages(spark, payloads):
    return table(
        spark,
        [
            (b"key", payload, 0, offset, at(0))
            for offset, payload in enumerate(payloads)
        ],
        schemas.MESSAGE_SCHEMA,
    )


def decode_by_offset(spark, wire_format, payloads):
    pings_df = wire_format.decode(make_messages(spark, payloads).coalesce(1))
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(pings_df, "msg_offset", *PING_COLUMNS.values())
    }


def test_avro_decodes_only_with_matching_framing(spark):
    payloads = [PING_BYTES, AVRO_FRAME_HEADER + PING_BYTES]
    assert decode_by_offset(spark, AvroFormat.from_file(framing="bare"), payloads) == {
        0: PING
    }
    assert decode_by_offset(spark, AvroFormat.from_file(), payloads) == {1: PING}


def test_malformed_avro_messages_are_dropped_without_affecting_valid_ones(spark):
    payload = AVRO_FRAME_HEADER + PING_BYTES
    malformed = [payload[:size] for size in range(len(payload))]
    malformed += [
        None,
        b"\x01" + payload[1:],
        AVRO_FRAME_HEADER + b"\x03" + PING_BYTES[1:],
        AVRO_FRAME_HEADER + b"\xfe\xff\xff\xff\x7f" + PING_BYTES,
    ]
    malformed += [AVRO_FRAME_HEADER + b"\xff" * 80, json_record(*PING)]
    valid = [payload + b"padding", b"\x00\xff\xff\xff\xff" + PING_BYTES]
    assert decode_by_offset(spark, AvroFormat.from_file(), malformed + valid) == {
        len(malformed): PING,
        len(malformed) + 1: PING,
    }
    assert decode_by_offset(spark, AvroFormat.from_file(), [None, b""]) == {}


texts = st.text() | st.sampled_from([63, 64, 8191, 8192]).map(lambda size: "x" * size)
doubles = st.floats(allow_nan=False) | st.just(NAN)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(texts, texts, doubles, doubles, doubles, texts),
        min_size=10,
        max_size=30,
    )
)
def test_avro_round_trip_is_bit_exact(spark, pings):
    wire_format = AvroFormat.from_file()
    expected = [AVRO_FRAME_HEADER + encode_avro_record(*ping) for ping in pings]
    encoded_df = wire_format.encode(
        table(spark, pings, schemas.PING_SCHEMA).coalesce(1)
    )
    assert [row.msg_value for row in encoded_df.collect()] == expected
    assert [
        AVRO_FRAME_HEADER + encode_avro_record(*ping)
        for ping in decode_by_offset(spark, wire_format, expected).values()
    ] == expected


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | texts, st.none() | doubles, st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=20,
    )
)
def test_avro_round_trip_preserves_nullable_fields_and_longs(spark, rows):
    rows = [*rows, (None, None, -(2**63)), ("", 0.0, 2**63 - 1)]
    pings_df = table(
        spark,
        [
            (vehicle_id, None, lat, *[None] * 4, micros)
            for vehicle_id, lat, micros in rows
        ],
        EXTENDED_PING_SCHEMA,
    )
    encoded_df = (
        AvroFormat.from_file(schema_id=2)
        .encode(pings_df.coalesce(1))
        .select("msg_value")
    )
    decoded_rows = AvroVersions().decode(encoded_df).collect()
    assert repr(
        [(row.vehicle_id, row.latitude, row.received_micros) for row in decoded_rows]
    ) == repr(rows)
    assert all(
        row.msg_value.endswith(bytes(3) + encode_avro_record(row.received_micros))
        for row in decoded_rows
    )


def test_schema_id_in_frame_header_selects_schema_version(spark):
    v2_payload = (
        bytes.fromhex("0000000002")
        + b"".join(b"\x02" + encode_avro_record(value) for value in PING)
        + encode_avro_record(2**40)
    )
    malformed = [v2_payload[:size] for size in range(len(v2_payload))]
    malformed += [
        v2_payload[:5] + union_index + v2_payload[6:]
        for union_index in (b"\x01", b"\x04")
    ]
    decoded_df = AvroVersions().decode(
        make_messages(
            spark,
            [
                v2_payload,
                AVRO_FRAME_HEADER + PING_BYTES,
                bytes(5) + PING_BYTES,
                *malformed,
            ],
        )
    )
    assert collect_sorted_rows(
        decoded_df, "msg_offset", "version", "received_micros"
    ) == [(0, 2, 2**40), (1, 1, None), (2, 1, None)]
    assert set(collect_sorted_rows(decoded_df, *PING_COLUMNS.values())) == {PING}


def test_schema_file_can_reorder_and_add_fields(spark, tmp_path):
    fields = [{"name": "fleet", "type": "string"}] + [
        {"name": n, "type": t} for n, t, _ in reversed(AvroFormat.from_file().fields)
    ]
    (tmp_path / "ping.avsc").write_text(
        json.dumps({"type": "record", "name": "Ping", "fields": fields})
    )
    wire_format = AvroFormat.from_file(str(tmp_path / "ping.avsc"))
    assert decode_by_offset(
        spark,
        wire_format,
        [AVRO_FRAME_HEADER + encode_avro_record("north", *reversed(PING))],
    ) == {0: PING}


@pytest.mark.parametrize(
    "content",
    [None, "{", "[]", '{"fields": []}', '{"fields": [{"name": "a", "type": "map"}]}'],
)
def test_missing_or_invalid_schema_file_raises(tmp_path, content):
    if content is not None:
        (tmp_path / "ping.avsc").write_text(content)
    with pytest.raises((OSError, ValueError)):
        AvroFormat.from_file(str(tmp_path / "ping.avsc"))


def test_json_decode_requires_single_complete_object(spark):
    payload = json_record(*PING)
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"17",
        b"[" + payload + b"]",
        payload[:-1],
        payload + b"x",
        payload + b"," + payload,
        b"{'speed': 1}",
    ]
    assert decode_by_offset(spark, JsonFormat(), [payload, *malformed]) == {0: PING}


def test_json_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        b"{}",
        b'{"latitude": [1], "speed": "fast", "longitude": -Infinity, "Timestamp": "x", "vehicle_id": " \\u00e9"}',
    ]
    assert decode_by_offset(spark, JsonFormat(), payloads) == {
        0: (None,) * 6,
        1: (" é", None, None, -INF, None, None),
    }


def test_every_message_is_routed_to_pings_or_quarantine(spark, tmp_path):
    payloads = [
        json_record(*PING),
        None,
        b"{",
        json_record("v", "soon", None),
        json_record("v", "2024-01-01", NAN, 1.0),
    ]
    sink = QuarantineSink(spark, str(tmp_path))
    sink.load(
        triage(
            make_messages(spark, payloads).selectExpr("*", "'json' AS topic"),
            JsonFormat(),
        )
    )
    assert collect_sorted_rows(sink.pings.read(), "msg_offset", "speed") == [(0, 60.0)]
    reasons = ["empty", "undecodable", "bad_time", "missing_field"]
    assert collect_sorted_rows(
        sink.quarantine.read(), "msg_offset", "reason", "msg_key", "msg_value"
    ) == [
        (offset, reason, b"key", payloads[offset])
        for offset, reason in enumerate(reasons, 1)
    ]


def test_publish_rejects_incomplete_pings_and_canonicalises_nan(spark, tmp_path):
    noncanonical_nan = struct.unpack(">d", bytes.fromhex("fff8000000000001"))[0]
    pings = [
        PING,
        PING,
        ("", "", noncanonical_nan, 0.0, 0.0, ""),
        (None, *PING[1:]),
        PING[:5],
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish(table(spark, pings, schemas.PING_SCHEMA), topic, AvroFormat.from_file())
        == 2
    )
    assert collect_sorted_rows(topic.read(spark), "msg_key", "msg_value") == [
        (b"", AVRO_FRAME_HEADER + encode_avro_record("", "", NAN, 0.0, 0.0, "")),
        *[(b"v1", AVRO_FRAME_HEADER + PING_BYTES)] * 2,
    ]


def test_folder_topic_offsets_follow_arrival_order_and_continue_across_writes(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for seconds in ([50, 0, 20], [70, 60]):
        publish(
            table(
                spark, [(*PING, at(second)) for second in seconds], schemas.PING_SCHEMA
            ),
            topic,
            AvroFormat.from_file(),
        )
    assert collect_sorted_rows(topic.read(spark), "msg_offset", "received_at") == list(
        enumerate(map(at, (0, 20, 50, 60, 70)))
    )


def test_materialised_pings_with_nulls_and_duplicates_get_contiguous_offsets(
    spark, tmp_path
):
    null_id_ping = (None, None, NAN, None, None, "")
    wire_format = AvroVersions()
    rows = [
        (*PING, at(50)),
        PING,
        *[(*PING, at(1))] * 2,
        (*null_id_ping, at(2)),
        (*null_id_ping, at(-20)),
    ]
    pings_df = materialise(table(spark, rows, schemas.PING_SCHEMA))
    topic = FolderTopic(str(tmp_path / "topic"))
    for batch_df, rejected_count in (
        (pings_df.filter("false"), 0),
        (pings_df.filter("received_at IS NULL"), 1),
        (pings_df, 1),
    ):
        assert (
            publish(
                with_received_micros(batch_df),
                topic,
                wire_format.versions[-1],
                partitions=1,
            )
            == rejected_count
        )
    assert collect_sorted_rows(
        wire_format.decode(topic.read(spark)), "msg_offset", "vehicle_id", "received_at"
    ) == [
        (0, None, at(-20)),
        (1, "v1", at(1)),
        (2, "v1", at(1)),
        (3, None, at(2)),
        (4, "v1", at(50)),
    ]


def test_nondeterministic_input_gets_contiguous_offsets(spark, tmp_path):
    random_seconds_udf = udf(
        lambda: random.randrange(10**6), "long"
    ).asNondeterministic()
    messages_df = materialise(make_messages(spark, [b"a"] * 50))
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.write(messages_df)
    topic.write(
        messages_df.withColumn("received_at", timestamp_seconds(random_seconds_udf()))
    )
    assert collect_sorted_rows(topic.read(spark), "msg_offset") == [
        (offset,) for offset in range(100)
    ]


def test_kafka_read_options_and_message_schema(spark):
    assert KafkaTopic(
        "broker.invalid:9092", "pings", "latest", 10_000
    ).read_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "pings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10000",
    }
    ddl = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        from_kafka_records(table(spark, [], ddl)).schema
        == make_messages(spark, []).schema
    )
