"""Invariant checks for plans with no SQL equivalent. Each check takes the result and the data directory."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from roadpulse.plans.definitions import expand_placeholders
from tests.comparing import assert_same_table, run_sql
from tests.made_up import AVRO_FRAME_HEADER, encode_avro_record


def rows(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(expand_placeholders(sql), data_dir).to_pylist()
    ]


def assert_columns_match_sql(result, sql, data_dir):
    """Assert that the result matches the SQL query on the columns that the query returns."""
    expected = run_sql(expand_placeholders(sql), data_dir)
    assert_same_table(result.select(expected.column_names), expected)


def values(result, *columns):
    return list(zip(*(result[name].to_pylist() for name in columns)))


def solve_page_rank(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, probability in edges:
        transitions[node_index[target], node_index[source]] = probability
    transitions[:, transitions.sum(axis=0) == 0] = 1 / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def publish_pings(result, data_dir):
    valid_pings = [
        ping
        for ping in rows("SELECT * EXCLUDE (received_at) FROM pings", data_dir)
        if None not in ping
    ]
    expected = Counter(
        (ping[0].encode().hex(), (AVRO_FRAME_HEADER + encode_avro_record(*ping)).hex())
        for ping in valid_pings
    )
    assert Counter(values(result, "key_hex", "value_hex")) == expected
    assert set(values(result, "msg_partition")) == {(0,), (1,), (2,)}
    assert len(set(values(result, "key_hex", "msg_partition"))) == len(
        set(values(result, "key_hex"))
    )


def avro_schema_upgrade(result, data_dir):
    def encode_nullable(value):
        return b"\x00" if value is None else b"\x02" + encode_avro_record(value)

    sql = """
        SELECT 2 AS version, * EXCLUDE (received_at), epoch_us(received_at) AS received_micros FROM pings
        UNION ALL SELECT 1, * EXCLUDE (msg_partition, msg_offset), NULL FROM ${avro_ingest}
    """
    assert_columns_match_sql(result, sql, data_dir)
    v1_messages = rows(
        "SELECT msg_value FROM avro_messages JOIN ${avro_ingest} USING (msg_partition, msg_offset)",
        data_dir,
    )
    v2_messages = [
        (
            bytes.fromhex("0000000002")
            + b"".join(map(encode_nullable, ping))
            + encode_avro_record(micros),
        )
        for version, *ping, micros in rows(sql, data_dir)
        if version == 2
    ]
    assert Counter(result["value_hex"].to_pylist()) == Counter(
        value.hex() for (value,) in v1_messages + v2_messages
    )


def paged_state_messages(result, data_dir):
    actual = {}
    for district, _, count, message in sorted(values(result, *result.column_names)):
        data = json.loads(message)["data"]
        assert (
            count == len(data) <= 500
            and not data.keys() & actual.setdefault(district, {}).keys()
        )
        actual[district] |= data
    assert actual == expected_documents_by_district(data_dir)


def expected_documents_by_district(data_dir):
    sql = """
        SELECT coalesce(district, 'unknown'), segment_id, state_value
        FROM ${state_decode} JOIN state_entries ON state_key = 'segment:' || segment_id
        LEFT JOIN road_segments USING (segment_id)
    """
    expected = {}
    for district, segment_id, value in rows(sql, data_dir):
        expected.setdefault(district, {})[segment_id] = json.loads(value)
    return expected


def initial_state_message(result, data_dir):
    expected = expected_documents_by_district(data_dir)
    assert {
        row["district"]: (row["segments"], json.loads(row["message"]))
        for row in result.to_pylist()
    } == {
        district: (len(data), {"type": "initial_state", "data": data})
        for district, data in expected.items()
    }


def approx_heavy_senders(result, data_dir):
    sql = """
        SELECT vehicle_id, count(*) AS est_pings, (sum(count(*)) OVER ())::BIGINT AS total_pings
        FROM pings WHERE vehicle_id <> '' GROUP BY vehicle_id QUALIFY est_pings * 200 >= total_pings
    """
    assert_columns_match_sql(result, sql, data_dir)


def approx_distinct_vehicles(result, data_dir):
    sql = """
        SELECT level, CASE level WHEN 'network' THEN 'all' WHEN 'district' THEN coalesce(district, 'unknown')
            ELSE segment_id END AS area,
            if(level = 'segment_hour', date_trunc('hour', event_time), NULL) AS hour_start,
            count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
        FROM ${matched_pings} JOIN road_segments USING (segment_id),
            unnest(['segment_hour', 'segment', 'district', 'network']) AS levels (level)
        WHERE vehicle_id <> '' GROUP BY ALL ORDER BY ALL
    """
    assert_columns_match_sql(
        result, f"SELECT * EXCLUDE (vehicles) FROM ({sql})", data_dir
    )
    estimates = result.sort_by([(name, "ascending") for name in result.column_names])[
        "vehicles"
    ].to_pylist()
    assert estimates == pytest.approx(
        [row[-1] for row in rows(sql, data_dir)], rel=0.03
    )


def approx_speed_percentiles(result, data_dir):
    sql = """
        SELECT segment_id, event_time::DATE, list(speed ORDER BY speed)
        FROM ${matched_pings} WHERE speed > 0 AND speed < 150 GROUP BY ALL
    """
    actual = sorted(values(result, *result.column_names))
    for (*key, speeds), row in zip(sorted(rows(sql, data_dir)), actual, strict=True):
        assert row[:3] == (*key, len(speeds))
        for quantile, estimate in zip((0.15, 0.5, 0.85), row[3:]):
            assert (
                speeds[int((quantile - 0.01) * len(speeds))]
                <= estimate
                <= speeds[int((quantile + 0.01) * len(speeds))]
            )


def sequence_map_matching(result, data_dir):
    sql = """
        SELECT vehicle_id, trip_no, list(candidates ORDER BY event_time) FROM (
            SELECT vehicle_id, trip_no, event_time, map_from_entries(list((segment_id, km))) AS candidates
            FROM (SELECT *, ${great_circle_km} AS km FROM ${trip_points}, road_segments) WHERE km < 1 GROUP BY ALL
        ) GROUP BY ALL
    """
    expected_trips = rows(sql, data_dir)
    actual_trips = (
        result.to_pandas().sort_values("event_time").groupby(["vehicle_id", "trip_no"])
    )
    assert len(actual_trips) == len(expected_trips)
    for vehicle_id, trip_no, candidates_by_point in expected_trips:
        costs = dict(candidates_by_point[0])
        for candidates in candidates_by_point[1:]:
            costs = {
                segment_id: km
                + min(
                    cost + 0.2 * (segment_id != prev_id)
                    for prev_id, cost in costs.items()
                )
                for segment_id, km in candidates
            }
        trip = actual_trips.get_group((vehicle_id, trip_no))
        path = trip.segment_id.to_numpy()
        path_cost = 0.2 * sum(path[1:] != path[:-1])
        path_cost += sum(
            dict(candidates)[segment_id]
            for candidates, segment_id in zip(candidates_by_point, path, strict=True)
        )
        assert [path_cost, *trip.trip_cost.unique()] == pytest.approx(
            [min(costs.values())] * 2
        )


def segment_importance(result, data_dir):
    segment_ids = [
        segment_id
        for (segment_id,) in rows("SELECT segment_id FROM road_segments", data_dir)
    ]
    expected = solve_page_rank(
        segment_ids,
        rows("SELECT from_segment, to_segment, share FROM ${segment_flows}", data_dir),
    )
    assert dict(values(result, "segment_id", "importance")) == pytest.approx(
        expected, rel=0.01
    )
    assert sum(result["importance"].to_pylist()) == pytest.approx(1)


def traffic_zones(result, data_dir):
    assert_columns_match_sql(
        result, "SELECT segment_id, district FROM road_segments", data_dir
    )
    zone_by_segment = dict(values(result, "segment_id", "zone_id"))
    assert dict(values(result, "zone_id", "zone_segments")) == Counter(
        zone_by_segment.values()
    )
    assert (
        all(zone_by_segment[zone_id] == zone_id for zone_id in zone_by_segment.values())
        and max(Counter(zone_by_segment.values()).values()) < len(zone_by_segment) / 3
    )
    sql = "SELECT segment_id, next_segment_id, driven FROM ${passage_moves} WHERE next_segment_id IS NOT NULL"
    transitions = rows(sql, data_dir)
    origin_counts = Counter(
        (zone_by_segment[src], driven) for src, _, driven in transitions
    )
    for zone_id, driven, jumps in values(result, "zone_id", "zone_moves", "zone_jumps"):
        assert (driven, jumps) == (
            origin_counts[zone_id, True],
            origin_counts[zone_id, False],
        )
    assert (
        np.mean(
            [
                zone_by_segment[src] == zone_by_segment[dst]
                for src, dst, driven in transitions
                if driven
            ]
        )
        > 0.75
    )


def jam_propagation(result, data_dir):
    sql = "SELECT episodes.* FROM ${congestion_episodes} AS episodes JOIN road_segments USING (segment_id)"
    assert_columns_match_sql(result, sql, data_dir)
    jams = {
        (jam["segment_id"], jam["episode_start"]): jam for jam in result.to_pylist()
    }
    for key, jam in jams.items():
        while jams[key]["cause_segment"]:
            effect = jams[key]
            key = (jams[key]["cause_segment"], jams[key]["cause_start"])
            assert (
                jams[key]["episode_start"]
                < effect["episode_start"]
                <= jams[key]["episode_end"]
            )
        assert (jam["root_segment"], jam["root_start"]) == key and 0 <= jam[
            "delay_seconds"
        ] < math.inf


def jam_root_causes(result, data_dir):
    ranks, delays = zip(*sorted(values(result, "place", "caused_delay_seconds")))
    assert list(ranks) == list(range(1, len(ranks) + 1)) and list(delays) == sorted(
        delays, reverse=True
    )
    assert all(
        1 <= segment_count <= jam_count
        for segment_count, jam_count in values(result, "roads_affected", "jams_caused")
    )


def speed_forecast(result, data_dir):
    sql = """
        SELECT a.segment_id, a.window_start, a.avg_speed AS current_speed, b.avg_speed AS actual_speed
        FROM ${measured_windows} AS a JOIN ${measured_windows} AS b USING (segment_id)
        WHERE b.window_start = a.window_start + INTERVAL 5 MINUTE AND a.window_start >= '2024-12-01'
    """
    assert_columns_match_sql(result, sql, data_dir)
    actual, predicted = np.array(values(result, "actual_speed", "predicted_speed")).T
    assert np.mean((predicted - actual) ** 2) < actual.var()


def congestion_onset_risk(result, data_dir):
    sql = """
        SELECT a.segment_id, a.window_start, b.status = 'congested' AS became_congested
        FROM ${measured_windows} AS a JOIN ${measured_windows} AS b USING (segment_id)
        WHERE b.window_start = a.window_start + INTERVAL 2 MINUTE AND a.window_start >= '2024-12-01'
            AND a.status IN ('clear', 'slow')
    """
    assert_columns_match_sql(result, sql, data_dir)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def incident_detection(result, data_dir):
    sql = "SELECT * EXCLUDE (duration_seconds, windows) FROM ${congestion_episodes} WHERE episode_start >= '2024-12-01'"
    assert_columns_match_sql(result, sql, data_dir)
    for kind, probability in values(result, "kind", "incident_probability"):
        assert 0 < probability <= 1 and (kind == "incident") == (probability > 0.5)


def travel_time_model(result, data_dir):
    sql = """
        SELECT vehicle_id, entered_at, segment_id, travel_seconds FROM ${segment_passages}
        WHERE travel_seconds IS NOT NULL AND entered_at >= '2025-01-01'
    """
    assert_columns_match_sql(result, sql, data_dir)
    assert all(
        0 < seconds < math.inf for seconds in result["predicted_seconds"].to_pylist()
    )


def learned_map_matcher(result, data_dir):
    sql = """
        SELECT vehicle_id, event_time, latitude, longitude, segment_id_actual, segment_id AS nearest_segment
        FROM ${pings_with_roads} WHERE event_time >= '2025-01-01'
    """
    assert_columns_match_sql(result, sql, data_dir)
    sql = """
        SELECT segment_id_actual FROM ${clean_pings} WHERE event_time < '2025-01-01' AND segment_id_actual <> ''
        UNION SELECT segment_id FROM road_segments UNION SELECT 'unknown'
    """
    allowed_ids = {segment_id for (segment_id,) in rows(sql, data_dir)}
    for latitude, longitude, segment_id in values(
        result, "latitude", "longitude", "predicted_segment"
    ):
        assert segment_id in allowed_ids and (
            math.isfinite(latitude + longitude) or segment_id == "unknown"
        )


def segment_profile_clusters(result, data_dir):
    periods = {
        "night": "NOT BETWEEN 6 AND 19",
        "morning": "BETWEEN 6 AND 10",
        "midday": "BETWEEN 11 AND 14",
        "evening": "BETWEEN 15 AND 19",
    }
    features_sql = ", ".join(
        f"coalesce(avg(speed) FILTER (hour(window_start) {hours}) / avg(speed), 1) AS {period}"
        for period, hours in periods.items()
    )
    from_sql = (
        "FROM ${measured_windows} GROUP BY ALL HAVING count(*) >= 20 AND avg(speed) > 0"
    )
    assert_columns_match_sql(
        result, f"SELECT segment_id, {features_sql} {from_sql}", data_dir
    )
    points = np.array(values(result, *periods))
    clusters = result["cluster_no"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


def learned_status_thresholds(result, data_dir):
    sql = """
        SELECT coalesce(district, 'unknown'), list(avg_speed ORDER BY avg_speed)
        FROM ${history_compact} JOIN road_segments USING (segment_id)
        WHERE avg_speed > 0 AND avg_speed < 150 GROUP BY ALL HAVING count(DISTINCT avg_speed) >= 3
    """
    actual = sorted(values(result, *result.column_names))
    for (district, speeds), row in zip(
        sorted(rows(sql, data_dir)), actual, strict=True
    ):
        classes = np.split(np.array(speeds), np.searchsorted(speeds, row[2:4], "right"))
        assert row[:2] == (district, len(speeds))
        assert row[4] == pytest.approx(
            sum(len(class_speeds) * class_speeds.var() for class_speeds in classes)
        )
