import json
import sys
from functools import partial
from types import SimpleNamespace

import pytest

from roadpulse import schemas
from roadpulse.cli import build_parser, main
from roadpulse.sinks.database import embedded_database
from roadpulse.sinks.key_value import FolderClient
from roadpulse.sources.formats import SCHEMA_FILES
from tests.comparing import assert_same_table, run_reference_query
from tests.made_up import at, json_record, collect_sorted_rows, table, write_data_folder


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands @ to `tmp_path`, which is seeded with one road segment and a few pings."""
    pings = [
        ("v", at(second).isoformat(), 1.0, 2.0, speed, "a", at(0))
        for second, speed in ((10, 60.0), (40, 0.0), (50, None))
    ]
    write_data_folder(
        tmp_path, pings=pings, road_segments=[("a", 1, 1.0, 2.0, "High Street", "Town")]
    )
    return lambda command_line: main(
        [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
    )


def test_end_to_end_from_publish_to_expire(spark, tmp_path, command, capsys):
    def read_rows(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    segments_arg = "--segments @/road_segments.parquet"
    stores_arg = "--stores @/stores"
    for _ in range(2):
        command("publish-pings --pings @/pings.parquet --topic @/topic")
        options = "--checkpoints @/checkpoints --road-index @/index --once --metrics --changes"
        command(f"avro-job --topic @/topic {segments_arg} {stores_arg} {options}")
    command(f"compact-archive {stores_arg}")
    command(f"board {stores_arg} {segments_arg}")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("rejected 1 pings", "compacted 2 hours", "High Street", "red")
    )
    assert (
        f"bytes of replaced files are kept in {tmp_path}/stores/archive/_replaced"
        in stdout
    )
    assert read_rows("stores/metrics", "epoch_id", "row_count") == [(0, 3), (1, 3)]
    assert read_rows("stores/changes/feed", "epoch_id", "old_status", "new_status") == [
        (0, "unknown", "congested")
    ]

    command(
        f"summary {stores_arg} --start 2025-01-01 --end 2025-01-02 --level day --latest-only --output @/summary"
    )
    assert read_rows("summary", "status", "total_vehicles") == [
        ("congested", 2),
        ("slow", 4),
    ]
    command(
        f"backfill {stores_arg} {segments_arg} --pings @/pings.parquet --start 2025-01-01 --end 2025-01-02"
    )
    command(f"compact-history {stores_arg}")
    assert read_rows("stores/windows", "window_start", "vehicle_count") == [
        (at(-30), 2),
        (at(0), 2),
        (at(30), 1),
    ]

    command(f"expire {stores_arg} --run-date 2025-03-31")
    assert read_rows("stores/history", "window_start") == [(at(0),), (at(30),)]
    command(f"rebuild-state {stores_arg} --moment 2999-01-01")
    command(f"snapshot {stores_arg} {segments_arg} --output @/snapshot")
    assert (
        json.loads(read_rows("snapshot", "message")[0][0])["data"]["a"]["vehicle_count"]
        == 1
    )


def test_json_job_starts_from_latest_offset_and_writes_no_archive(
    spark, tmp_path, command, capsys
):
    for speeds in ([70.0], [30.0, 0.0]):
        payloads = [
            json_record("v", at(10).isoformat(), 1.0, 2.0, speed) for speed in speeds
        ]
        table(
            spark, [(None, payload) for payload in payloads], schemas.MESSAGE_SCHEMA
        ).write.parquet(f"{tmp_path}/topic", mode="append")
        command(
            "json-job --topic @/topic --segments @/road_segments.parquet --stores @/stores --checkpoints @/checkpoints"
            " --once --console --plausible-only --slide-seconds 60"
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/stores/history"), "avg_speed", "vehicle_count"
    ) == [(30.0, 1)]
    assert sorted(store_dir.name for store_dir in (tmp_path / "stores").iterdir()) == [
        "history",
        "state",
    ]
    assert "2025-01-01 00:01:00" in capsys.readouterr().out


def test_writes_to_and_queries_external_stores(spark, tmp_path, command, monkeypatch):
    monkeypatch.setitem(
        sys.modules,
        "clients",
        SimpleNamespace(connect=partial(FolderClient, tmp_path / "server")),
    )
    segments_arg = "--segments @/road_segments.parquet"
    client_arg = "--key-value-client clients:connect"
    command("publish-pings --pings @/pings.parquet --topic @/topic")
    with embedded_database(spark) as url:
        job = "avro-job --topic @/topic --stores @/stores --checkpoints @/checkpoints --once --no-archive"
        command(f"{job} {segments_arg} {client_arg} --jdbc-url {url}")
        command(
            f"summary --jdbc-url {url} --start 2024-12-31 --end 2025-01-02 --level day --output @/summary"
        )
    command(f"board {segments_arg} {client_arg} --output @/board")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/board"), "segment_id", "status"
    ) == [("a", "congested")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/summary"), "total_vehicles"
    ) == [(1,), (1,), (2,)]


def test_land_limits_batch_size_and_reads_mixed_schema_versions(
    spark, tmp_path, command
):
    versions_arg = "--schema-versions " + json.dumps(
        SCHEMA_FILES, separators=(",", ":")
    )
    for options in ("", versions_arg):
        command(f"publish-pings --pings @/pings.parquet --topic @/topic {options}")
    command(
        f"land --topic @/topic --stores @/stores --checkpoints @/checkpoints --once --max-per-batch 2 {versions_arg}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/stores/landed/batches"), "messages"
    ) == [(1,), (2,), (2,)]
    assert spark.read.parquet(f"{tmp_path}/stores/landed/pings").count() == 4


def test_input_ended_flag_closes_remaining_windows(spark, tmp_path, command):
    command("publish-pings --pings @/pings.parquet --topic @/topic")
    command(
        "live-view closed_windows --topic @/topic --segments @/road_segments.parquet --stores @/stores"
        " --checkpoints @/checkpoints --input-ended"
    )
    assert spark.read.parquet(f"{tmp_path}/stores/closed_windows").count() == 3


def test_live_view_land_and_reconcile_jobs_write_expected_rows(
    spark, tmp_path, command
):
    def read_rows(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/stores/{name}"), *columns
        )

    conflicting_ping = json_record("v", at(10).isoformat(), 1.0, 2.0, 61.0)
    table(
        spark, [(None, conflicting_ping, 0, 0, at(0))], schemas.MESSAGE_SCHEMA
    ).write.parquet(f"{tmp_path}/json")
    command("publish-pings --pings @/pings.parquet --topic @/topic")
    segments_arg = "--segments @/road_segments.parquet"
    for job in (
        f"live-view positions {segments_arg}",
        f"live-view speeds {segments_arg}",
        "land",
        "reconcile-topics --json-topic @/json",
    ):
        command(
            f"{job} --topic @/topic --stores @/stores --checkpoints @/checkpoints --once"
        )
    assert read_rows("positions", "event_time", "segment_id") == [(at(40), "a")]
    assert read_rows("speeds", "live_speed", "usual_speed") == [(60.0, None)]
    assert read_rows("landed/pings", "speed") == [(0.0,), (60.0,)]
    assert read_rows("topic_pairs", "event_time", "same_reading") == [(at(10), False)]


def test_input_ended_flag_drains_rate_limited_backlog(spark, tmp_path, command):
    for _ in range(3):
        command("publish-pings --pings @/pings.parquet --topic @/topic")
    command(
        "live-view sessions --topic @/topic --segments @/road_segments.parquet --stores @/stores"
        " --checkpoints @/checkpoints --max-per-batch 1 --input-ended"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/stores/sessions")) == [
        ("v", at(10), at(40), 6, 30.0)
    ]


def test_missing_schema_file_fails_before_job_starts(tmp_path, command):
    job = "avro-job --topic @/topic --segments @/road_segments.parquet --stores @/stores --checkpoints @/checkpoints"
    with pytest.raises(OSError):
        command(f"{job} --schema-file @/missing.avsc")
    assert not (tmp_path / "checkpoints").exists()


def test_missing_store_path_raises(command):
    with pytest.raises(FileNotFoundError):
        command("summary --stores @/missing --start 2025-01-01 --end 2025-01-02")


def test_avro_job_default_arguments():
    args = build_parser().parse_args(
        "avro-job --topic t --segments s --stores o --checkpoints c".split()
    )
    assert (args.trigger_seconds, args.start, args.archive, args.console) == (
        90,
        "earliest",
        True,
        False,
    )


def test_named_plan_matches_reference_query(spark, tmp_path, command):
    command('plan match_pings --data @ --output @/matches --parameters {"radius_km":1}')
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/matches").toArrow(),
        run_reference_query("match_pings", str(tmp_path)),
    )
