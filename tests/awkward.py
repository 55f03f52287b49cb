"""Edge-case data for all input tables: ties, boundary values, duplicates, hot keys and invalid records.

All data is synthetic, including the corrupt messages and malformed JSON.
"""

import json
import random
from datetime import timedelta

from tests.made_up import (
    AVRO_FRAME_HEADER,
    INF,
    NAN,
    at,
    encode_avro_record,
    json_record,
    random_point_near,
    make_history_row,
)

# Districts at a typical location, on the antimeridian, on the equator and at the north pole.
DISTRICT_CENTRES = {
    "Inland": (48.2, 16.3),
    "Dateline": (-44.0, 180.0),
    "Equator": (0.0, 30.0),
    None: (89.995, 0.0),
}
ROADS_PER_DISTRICT = 6
BRIDGE_SEGMENT_ID = "rd-0000001"


class EdgeCaseRandom(random.Random):
    def sometimes(self, default, *edge_cases, rate=0.06):
        return self.choice(edge_cases) if self.random() < rate else default


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = EdgeCaseRandom(seed)
    segments = _roads(rng)
    segment_ids = (
        [segment[0] for segment in segments[:12]]
        + [BRIDGE_SEGMENT_ID] * 6
        + ["twin", "nowhere", "unlisted"]
    )
    pings = _generate_pings(rng, segments)
    entries = {
        f"segment:{segment_id}": _generate_json_document(rng)
        for segment_id in segment_ids
    } | {"Segment:twin": "{}", "lock:1": "held"}
    tables = {
        "road_segments": segments,
        "pings": pings,
        "avro_messages": _generate_topic_messages(
            rng, pings, _encode_framed_avro, [b"{}"]
        ),
        "json_messages": _generate_topic_messages(
            rng,
            pings,
            json_record,
            [b"{}", b"[]", b"null", b"{} {}", b'{"speed": "x"}'],
        ),
        "status_history": _generate_status_history(rng, segment_ids),
        "status_updates": _generate_updates(rng, segment_ids),
        "state_entries": list(entries.items()),
        "state_polls": _generate_polls(rng, entries),
    }
    tables["pings"] = pings + _generate_commuter_pings(rng, segments)
    return tables | {
        "incident_reports": _generate_incident_reports(rng, tables["status_history"])
    }


def _roads(rng):
    segments = []
    for district, centre in DISTRICT_CENTRES.items():
        for _ in range(ROADS_PER_DISTRICT):
            point = random_point_near(rng, *centre, 1.5)
            polyline = [
                random_point_near(rng, *point, 0.7) for _ in range(rng.randint(0, 4))
            ]
            polyline = rng.sometimes(
                polyline, [*polyline, (NAN, 1.0)], [None, *polyline], None, rate=0.3
            )
            segment_id = rng.choice(["r:%d", "Ré-%d", 'q"%d']) % len(segments)
            segment_id = {0: BRIDGE_SEGMENT_ID, 7: "unknown", 8: ""}.get(
                len(segments), segment_id
            )
            segments.append(
                (
                    segment_id,
                    30 - 3 * len(segments),
                    *point,
                    "High Street",
                    district,
                    polyline,
                )
            )
    return [
        *segments,
        ("twin", 500, *segments[1][2:]),
        ("nowhere", 2**62, NAN, INF, "Lost Lane", "Inland", None),
    ]


def _generate_pings(rng, segments):
    pings = [
        ("extreme", "1970-01-01", *segments[0][2:4], 1e300, BRIDGE_SEGMENT_ID, at(0))
    ]
    pings += [("extreme", at(1).isoformat(), 90.0, 180.0, -0.0, "", at(1))]
    for vehicle_id in (
        ["shared"] * 12 + [f"v{n}" for n in range(20)] + ["V1", " v1", "", None]
    ):
        district_index = rng.randrange(len(DISTRICT_CENTRES))
        event_seconds = rng.choice([-7 * 3600, -900, -600, -300])
        for _ in range(6):
            segment = segments[ROADS_PER_DISTRICT * district_index + rng.randrange(3)]
            base_speed = rng.choice([0.0, 2.0, 10.0, 20.0, 45.0, 70.0])
            for _ in range(rng.randint(1, 12)):
                event_seconds += rng.sometimes(
                    rng.choice([7.25, 15, 30]), 0, 300, 300.000001, 900
                )
                reading = _generate_reading(rng, event_seconds, segment, base_speed)
                for _ in range(rng.sometimes(1, 2, 5)):
                    pings.append(
                        (
                            vehicle_id,
                            *reading,
                            at(
                                int(event_seconds)
                                + rng.sometimes(1, 100, 121, 700, rate=0.3)
                            ),
                        )
                    )
    return pings


def _generate_commuter_pings(rng, segments):
    """Generate pings for vehicles on overlapping sections of one route, some with a loop or a position jump."""
    pings = []
    for vehicle_index in range(14):
        event_seconds = -600
        route = segments[
            rng.randint(0, 1) : rng.randint(4, ROADS_PER_DISTRICT)
        ] * rng.randint(1, 2)
        for segment in route:
            event_seconds += rng.sometimes(rng.choice([120, 150.5]), 1)
            pings.append(
                (
                    f"commuter{vehicle_index}",
                    at(event_seconds).isoformat(),
                    *segment[2:4],
                    40.0,
                    segment[0],
                    at(int(event_seconds) + 1),
                )
            )
    return pings


def _generate_incident_reports(rng, history):
    reports = []
    for index, (segment_id, start, end, *_) in enumerate(rng.sample(history, 200)):
        started_at = rng.choice(
            [start, end, start - timedelta(minutes=15), start + timedelta(hours=3)]
        )
        ended_at = rng.sometimes(
            start, None, started_at, started_at + timedelta(days=40), at(9e10), rate=0.5
        )
        reported_segment_id = rng.sometimes(segment_id, None, f"{segment_id} ")
        reports.append(
            (
                7 * index,
                reported_segment_id,
                started_at,
                ended_at,
                rng.choice(["crash", None]),
            )
        )
    return reports


def _generate_reading(rng, event_seconds, segment, base_speed):
    raw_timestamp = rng.sometimes(
        at(event_seconds).isoformat(),
        f"{at(event_seconds + 7200)}+02:00",
        "2025-02-30",
        "12:30",
        "2024",
        None,
    )
    lat, lon = rng.sometimes(
        random_point_near(rng, *segment[2:4], 0.4),
        random_point_near(rng, 10, 10, 0.2),
        (0.0, 0.0),
        rate=0.1,
    )
    invalid_positions = [
        (NAN, lon),
        (lat, -INF),
        (None, lon),
        (lat, lon + 360),
        (180 - lat, lon - 180),
    ]
    speed = rng.sometimes(base_speed, NAN, INF, None, -1.0, 150.0, 45.000001)
    return (
        raw_timestamp,
        *rng.sometimes((lat, lon), *invalid_positions),
        speed,
        rng.sometimes(segment[0], None, "", "unlisted"),
    )


def _encode_framed_avro(*payload):
    return AVRO_FRAME_HEADER + (
        b"\x01" if None in payload else encode_avro_record(*payload)
    )


def _generate_topic_messages(rng, pings, encode, corrupt_values):
    messages, offsets = [], [0, 10**12, 5]
    for *payload, received_at in sorted(pings, key=lambda ping: ping[-1]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.sometimes(1, 2, 1000)
        value = encode(*payload)
        value = rng.sometimes(
            value, value[: rng.randrange(len(value))], None, b"", *corrupt_values
        )
        delay = timedelta(seconds=rng.sometimes(0, 120, 120.001, rate=0.2))
        messages.append(
            (b"key", value, partition, offsets[partition], received_at + delay)
        )
    return messages


def _generate_status_history(rng, segment_ids):
    history = []
    for _ in range(70):
        segment_id = rng.choice(segment_ids)
        base_speed = rng.choice([8.0, 19.0, 40.0, 60.0])
        start = rng.choice([-122, -92, -78, -77, -31, -7, 0]) * 86400 - rng.choice(
            [300, 900]
        )
        start -= rng.sometimes(0, 4, 9, 13, 18, rate=0.4) * 3600
        for _ in range(rng.randint(1, 40)):
            start += rng.sometimes(30, 60, 90, 300, 330)
            for _ in range(rng.randint(1, 3)):
                speed = rng.sometimes(
                    base_speed + rng.randrange(-24, 24) / 8,
                    NAN,
                    INF,
                    20.0,
                    45.0,
                    0.0,
                    -3.0,
                    250.0,
                )
                count = rng.sometimes(rng.randint(1, 9), 0)
                row = make_history_row(
                    segment_id,
                    rng.sometimes(start, start + 7),
                    speed,
                    count,
                    rng.choice([0, 90]),
                )
                end = rng.sometimes(row[2], at(start + 600), row[1])
                status = rng.sometimes(row[5], "Slow", "congested")
                history += [
                    (segment_id, row[1], end, speed, count, status, row[6])
                ] * rng.sometimes(1, 3)
    return history


def _generate_updates(rng, segment_ids):
    updates = []
    for _ in range(300):
        speed = rng.choice([NAN, -INF, 0.0, 20.125, 50.375])
        segment_id, *values, status, _ = make_history_row(
            rng.choice(segment_ids), 30 * rng.randint(-12, 4), speed, rng.randint(1, 3)
        )
        update = (
            rng.choice([3, 4, 9]),
            segment_id,
            *(rng.sometimes(value, None) for value in (*values, status or None)),
        )
        updates += [update] * rng.sometimes(1, 2)
    return updates


def _generate_json_document(rng):
    fields = {
        "avg_speed": rng.sometimes(
            rng.choice([0.0, 12.5, 61.27]), None, "none", [1], rate=0.2
        ),
        "vehicle_count": rng.sometimes(3, None, 2.5, 2**40, rate=0.2),
        "status": rng.sometimes("slow", None, "", "Slow", rate=0.2),
        "window_end": rng.sometimes(
            at(rng.choice([-9000, -480, -120, 600])).isoformat(), None, "soon", rate=0.2
        ),
    }
    return rng.sometimes(
        json.dumps(fields),
        None,
        "",
        "{}",
        "17",
        json.dumps(fields)[:-1],
        '{"a": 1} x',
        rate=0.2,
    )


def _generate_polls(rng, entries):
    polls, store = [], dict(entries)
    for second in range(0, 24, 2):
        if second % 6 == 0:
            store[rng.choice(list(store))] = _generate_json_document(rng)
        polls += [
            (at(second), key, value)
            for key, value in store.items()
            if second != 8 or key == "lock:1"
        ]
    return polls
