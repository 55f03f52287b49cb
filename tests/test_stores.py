import json
import sqlite3
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    rand,
    sha2,
    spark_partition_id,
    xxhash64,
)

from roadpulse import schemas
from roadpulse.files import Folder
from roadpulse.operators import state
from roadpulse.operators.history import summarise
from roadpulse.plans.stores import sql_history_job
from roadpulse.session import materialise, overriding, release_materialised
from roadpulse.sinks.archive import Archive
from roadpulse.sinks.database import (
    JdbcHistory,
    embedded_database,
    open_sql_history,
    scratch_database,
)
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.history import HistoryTable, WindowTable
from roadpulse.sinks.key_value import FolderClient, KeyValueState
from roadpulse.sinks.keyed import KeyedTable
from roadpulse.sinks.snapshots import RETAINED_VERSIONS
from roadpulse.sinks.sqlite import SqliteTable
from roadpulse.sinks.state import StateStore
from roadpulse.sinks.table import ParquetTable
from tests.made_up import (
    INF,
    BASE_TIME,
    NAN,
    at,
    collect_sorted_rows,
    table,
    make_history_row,
    write_data_folder,
)

SECONDS_PER_DAY = 86400


def data_files(folder: Path) -> set[Path]:
    return {
        file
        for file in folder.rglob("*.parquet")
        if not file.relative_to(folder).parts[0].startswith("_")
    }


def make_status_updates(spark, *rows):
    return table(spark, rows, schemas.STATUS_SCHEMA)


def on(day: str, road: str = "a") -> tuple:
    return make_history_row(
        road, (datetime.fromisoformat(day) - BASE_TIME).total_seconds(), 30.0
    )


def inject_move_failure(monkeypatch, failing_move: int) -> None:
    original_move = Folder.move
    move_counter = iter(range(99))

    def flaky_move(folder, source, target):
        if next(move_counter) == failing_move:
            raise OSError("crash made up for the test")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", flaky_move)


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path), "id bigint")
    parquet_table.append(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        parquet_table.rewrite(
            lambda df: df.withColumn("id", raise_error("failure made up for the test"))
        )
    assert collect_sorted_rows(parquet_table.read()) == [(0,), (1,), (2,)]


def test_rewrite_deletes_only_files_from_current_run(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), "id bigint").rewrite(
        lambda _: spark.range(0, 1, 1, 1)
    )
    (original_file,) = data_files(tmp_path)
    reopened_table = ParquetTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        reopened_table.rewrite(lambda df: df.withColumn("id", col("id") + 1))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(3,)]
    assert [file.name for file in tmp_path.glob("_*/**/*.parquet")] == [
        original_file.name
    ]


def test_history_file_layout_and_idempotent_replay(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    rows = [
        make_history_row("b", 30, 50.0),
        make_history_row("b", 0, 50.0),
        make_history_row("a", 60, 50.0),
        make_history_row("a", 60, 50.0),
    ]
    batch_df = make_status_updates(
        spark,
        *rows,
        ("a", at(-30), at(30), NAN, 1, None),
        ("a", None, at(0), 1.0, 1, "slow"),
    )
    assert history.write_epoch(batch_df, Epoch(7), now=at(100.9)) == 1
    files = data_files(tmp_path / "history")
    history.write_epoch(batch_df, Epoch(7))
    assert data_files(tmp_path / "history") == files
    assert set(
        collect_sorted_rows(history.read(), "yyyymm", "status", "processing_time")
    ) == {
        (202412, "", at(100)),
        (202501, "clear", at(100)),
    }

    (january_file,) = (
        pq.ParquetFile(file) for file in files if file.parent.name == "yyyymm=202501"
    )
    assert january_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert [
        (row["segment_id"], row["window_start"].second)
        for row in january_file.read().to_pylist()
    ] == [
        ("a", 0),
        ("b", 0),
        ("b", 30),
    ]


def test_same_epoch_id_from_different_feed_is_not_treated_as_replay(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    for feed in ("first", "second"):
        history.write_epoch(
            make_status_updates(spark, make_history_row("a", 0, 50.0)), Epoch(0, feed)
        )
    assert (
        history.write_epoch(make_status_updates(spark, ("a",), ("b",)), Epoch(1)) == 2
    )
    assert history.read().count() == 2


def test_retention_uses_calendar_months_and_skips_unaffected_partitions(
    spark, tmp_path
):
    history = HistoryTable(spark, str(tmp_path))
    days = ["2024-10-31", "2024-11-27T23:59", "2024-11-28", "2024-11-30", "2024-12-01"]
    history.load(table(spark, map(on, days), schemas.HISTORY_SCHEMA))
    december_files = data_files(tmp_path / "yyyymm=202412")
    for run_date, retained_days in (
        (date(2025, 2, 27), days[2:]),
        (date(2025, 2, 27), days[2:]),
        (date(2025, 2, 28), days[4:]),
    ):
        history.expire(run_date)
        assert collect_sorted_rows(history.read(), "window_start") == [
            (datetime.fromisoformat(day),) for day in retained_days
        ]
    assert data_files(tmp_path) == december_files


def test_backfill_overwrites_entire_range_including_dates_without_new_rows(
    spark, tmp_path
):
    history = HistoryTable(spark, str(tmp_path))
    history.load(
        table(
            spark,
            map(on, ["2024-10-05", "2024-11-30", "2024-12-02", "2024-12-02"]),
            schemas.HISTORY_SCHEMA,
        )
    )
    for _ in range(2):
        history.backfill(
            make_status_updates(
                spark, on("2024-12-01", "new"), on("2024-12-02", "new")
            ),
            "2024-11-30",
            "2024-12-02",
        )
        assert collect_sorted_rows(history.read(), "yyyymm", "segment_id") == [
            (202410, "a"),
            (202412, "a"),
            (202412, "a"),
            (202412, "new"),
        ]


def test_merge_rewrites_only_partitions_with_updates(spark, tmp_path):
    window_table = WindowTable(spark, str(tmp_path))
    window_table.load(
        table(
            spark,
            [
                on("2024-11-05"),
                make_history_row("a", -60, 30.0),
                make_history_row("b", -60, 30.0),
            ],
            schemas.HISTORY_SCHEMA,
        )
    )
    november_files = data_files(tmp_path / "yyyymm=202411")
    updates_df = table(
        spark,
        [
            (2, *make_history_row("a", -60, 10.0)),
            (1, *make_history_row("a", -60, 70.0, 9)),
            (1, *make_history_row("a", 0, 5.0)),
        ],
        schemas.UPDATE_SCHEMA,
    )
    window_table.merge(updates_df)
    assert collect_sorted_rows(window_table.read(), "avg_speed", "action") == [
        (5.0, "inserted"),
        (10.0, "updated"),
        (30.0, "kept"),
        (30.0, "kept"),
    ]
    merged_rows = collect_sorted_rows(window_table.read(), *schemas.STATUS_COLUMNS)
    window_table.merge(updates_df)
    assert (
        collect_sorted_rows(window_table.read(), *schemas.STATUS_COLUMNS) == merged_rows
    )
    assert data_files(tmp_path / "yyyymm=202411") == november_files


@pytest.mark.parametrize("failing_move", [0, 2, 3, 4])
def test_interrupted_compaction_completes_on_next_run(
    spark, tmp_path, monkeypatch, failing_move
):
    def open_archive():
        return Archive(spark, f"{tmp_path}/archive", f"{tmp_path}/quarantine")

    for epoch_id in (1, 2):
        open_archive().write_epoch(
            make_status_updates(spark, make_history_row("a", 0, 50.0)), Epoch(epoch_id)
        )
    inject_move_failure(monkeypatch, failing_move)
    with pytest.raises(OSError):
        open_archive().compact()
    open_archive().compact()
    open_archive().write_epoch(
        make_status_updates(spark, make_history_row("a", 0, 50.0)), Epoch(2)
    )
    assert collect_sorted_rows(open_archive().read(), "epoch_id") == [(1,), (2,)]
    assert [file.parent for file in data_files(tmp_path / "archive")] == [
        tmp_path / "archive/year=2025/month=1/day=1/hour=0"
    ]


def test_large_epochs_are_compacted_exactly_once(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive", f"{tmp_path}/quarantine")
    segment_id = sha2(rand().cast("string"), 512)
    start = lit(at(0))
    for epoch_id in range(3):
        batch_df = (
            spark.range(80_000)
            .select(segment_id, start, start, "id", "id", lit("slow"))
            .toDF(*schemas.STATUS_COLUMNS)
        )
        with overriding(
            spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
        ):
            archive.write_epoch(batch_df, Epoch(epoch_id))
    assert (
        min(file.stat().st_size for file in data_files(tmp_path / "archive"))
        > 5_000_000
    )
    assert (archive.compact(), archive.compact()) == ([(2025, 1, 1, 0)], [])
    assert collect_sorted_rows(
        archive.read().groupBy("_metadata.file_name").count(), "count"
    ) == [(240_000,)]


@pytest.mark.parametrize("store", ["state", "history", "archive"])
def test_rewrite_is_atomic_for_readers_when_any_move_fails(
    spark, tmp_path, monkeypatch, store
):
    def open_store(path):
        store_cls = {"state": StateStore, "history": HistoryTable}.get(store)
        return (
            store_cls(spark, path)
            if store_cls
            else Archive(spark, path, f"{path}-quarantine")
        )

    column = "state_value" if store == "state" else "status"
    updated_flags = []
    for failing_move in range(99):
        path = f"{tmp_path}/{failing_move}"
        open_store(path).write_epoch(
            make_status_updates(spark, on("2024-11-05", "a"), on("2024-12-05", "b")),
            Epoch(0),
        )
        with monkeypatch.context() as patch:
            inject_move_failure(patch, failing_move)
            try:
                open_store(path).rewrite(lambda df: df.withColumn(column, lit("new")))
                break
            except OSError:
                updated_flags.append(
                    [
                        value == "new"
                        for (value,) in collect_sorted_rows(
                            open_store(path).read(), column
                        )
                    ]
                )
    assert updated_flags == [[False, False]] + [[True, True]] * (len(updated_flags) - 1)
    assert collect_sorted_rows(open_store(path).read(), column) == [("new",)] * 2


def test_retained_state_snapshot_stays_readable_after_later_batches(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    snapshot_dfs = []
    for epoch_id in range(RETAINED_VERSIONS + 2):
        store.write_epoch(
            make_status_updates(spark, make_history_row("a", 0, 50.0)), Epoch(epoch_id)
        )
        snapshot_dfs.append(StateStore(spark, str(tmp_path)).read())
    assert collect_sorted_rows(snapshot_dfs[2], "last_epoch_id") == [(2,)]
    assert len({file.parent for file in data_files(tmp_path)}) == RETAINED_VERSIONS


def test_small_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    def make_records(count, seed):
        return spark.range(0, count, 1, 1).withColumn(
            "value", xxhash64("id", lit(seed))
        )

    bytes_written = []
    for size in (1_000, 100_000):
        keyed_table = KeyedTable(
            spark, f"{tmp_path}/{size}", "id bigint, value bigint", ["id"]
        )
        keyed_table.upsert(make_records(size, 0))
        files_before = data_files(tmp_path / str(size))
        for seed in (1, 2):
            keyed_table.upsert(make_records(10, seed))
        bytes_written.append(
            sum(
                file.stat().st_size
                for file in data_files(tmp_path / str(size)) - files_before
            )
        )
        assert keyed_table.read().count() == size and collect_sorted_rows(
            keyed_table.read().filter("id < 10")
        ) == collect_sorted_rows(make_records(10, 2))
    assert bytes_written[0] == bytes_written[1]


def test_upserts_are_compacted_when_they_exceed_partition_size(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint, day int", ["id"], ["day"]
    )
    for value in range(6):
        keyed_table.upsert(
            spark.range(value, 8, 1, 1).withColumns(
                {"value": lit(value), "day": col("id") % 2}
            )
        )
    assert collect_sorted_rows(keyed_table.read(), "id", "value") == [
        (n, min(n, 5)) for n in range(8)
    ]
    assert len(data_files(tmp_path)) <= 2 * 3


def test_release_materialised_deletes_backing_files(spark):
    materialised_df = materialise(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in materialised_df.inputFiles()]
    release_materialised(materialise(materialised_df))
    assert all(file.exists() for file in files)
    release_materialised(materialised_df, spark.range(3))
    assert not any(file.exists() for file in files)


def test_rows_without_partition_hour_overwrite_quarantine_per_epoch(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive", f"{tmp_path}/quarantine")
    for epoch_id, segment_id in ((1, "a"), (2, "b"), (2, "b")):
        archive.write_epoch(
            make_status_updates(spark, (segment_id,), (segment_id,)), Epoch(epoch_id)
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "epoch", "segment_id"
    ) == [(1, "a"), (2, "b")]
    assert archive.read().isEmpty() and archive.compact() == []


@pytest.mark.parametrize(
    ("policy", "end"),
    [
        (state.LAST_WRITE, "2025-01-01T00:01:00"),
        (state.MONOTONIC, "2025-01-01T00:11:00"),
    ],
)
def test_state_store_applies_policy_and_preserves_unrelated_entries(
    spark, tmp_path, policy, end
):
    # The malformed entries are synthetic test data.
    unrelated_entries = [
        ("Segment:a", "{ }"),
        ("lock:a", None),
        ("segment:broken", "{bad"),
    ]
    store = StateStore(spark, str(tmp_path), policy)
    store.load(table(spark, unrelated_entries, schemas.STATE_ENTRY_SCHEMA))
    for epoch_id, start in 2 * [(1, 600), (2, 0)]:
        store.write_epoch(
            make_status_updates(
                spark,
                make_history_row("a:1", start - 30, 9.0),
                ("a:1", None, at(start + 60), NAN),
            ),
            Epoch(epoch_id),
        )
    entries = dict(collect_sorted_rows(store.read(), "state_key", "state_value"))
    assert json.loads(entries.pop("segment:a:1")) == {
        "avg_speed": None,
        "vehicle_count": 0,
        "status": "unknown",
        "window_end": end,
    }
    assert entries == dict(unrelated_entries)


def test_infinite_speeds_round_trip_as_valid_json_numbers(spark):
    entries_df = state.encode(
        make_status_updates(
            spark, make_history_row("a", 0, INF), make_history_row("b", 0, -INF)
        )
    )
    assert [
        json.loads(value, parse_constant=pytest.fail)["avg_speed"]
        for _, value in collect_sorted_rows(entries_df)
    ] == [INF, -INF]
    assert collect_sorted_rows(state.decode(entries_df), "segment_id", "avg_speed") == [
        ("a", INF),
        ("b", -INF),
    ]


@pytest.mark.parametrize("pages", [1, 3])
def test_snapshot_messages_contain_each_document_once(spark, pages):
    documents = {
        f'r"{n}:é': {"avg_speed": n, "status": None, "extra": [{"n": n}]}
        for n in range(12)
    } | {"odd": 17}
    entries = [
        (f"segment:{segment_id}", json.dumps(document))
        for segment_id, document in documents.items()
    ]
    entries = table(
        spark,
        [*entries, ("segment:bad", "{"), ("other:x", "{}")],
        schemas.STATE_ENTRY_SCHEMA,
    )
    segments_df = table(
        spark,
        [(segment_id, "Town") for segment_id in documents if segment_id != "odd"],
        "segment_id string, district string",
    )
    messages = [
        (row, json.loads(row.message))
        for row in state.build_snapshot_messages(
            entries, segments_df, roads_per_page=12 // pages
        ).collect()
    ]
    assert sorted(row.district for row, _ in messages) == ["Town"] * pages + ["unknown"]
    assert all(
        message["type"] == "initial_state" and len(message["data"]) == row.segments
        for row, message in messages
    )
    assert sorted(
        pair for _, message in messages for pair in message["data"].items()
    ) == sorted(documents.items())


def test_empty_store_produces_one_empty_snapshot_message(spark):
    (row,) = state.build_snapshot_messages(
        table(spark, [], schemas.STATE_ENTRY_SCHEMA),
        table(spark, [], schemas.SEGMENT_SCHEMA),
    ).collect()
    assert (row.district, row.segments, json.loads(row.message)) == (
        "unknown",
        0,
        {"type": "initial_state", "data": {}},
    )


def test_key_value_sink_writes_latest_window_per_segment(spark, tmp_path):
    class RecordingClient:
        def mset(self, entries):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(entries))

        def close(self):
            pass

    batch_df = make_status_updates(
        spark,
        make_history_row("a", 0, 50.0),
        *(make_history_row(segment_id, 30, 0.0) for segment_id in "abc"),
    )
    KeyValueState(RecordingClient, entries_per_call=2).write_epoch(batch_df, Epoch(0))
    calls = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert max(map(len, calls)) <= 2
    assert {
        key: json.loads(value)["avg_speed"]
        for call in calls
        for key, value in call.items()
    } == {f"segment:{segment_id}": 0.0 for segment_id in "abc"}


def test_interrupted_key_value_write_loses_no_entries(spark, tmp_path):
    class FailingClient(FolderClient):
        def mset(self, entries):
            super().mset(
                {key: value for key, value in entries.items() if key == "segment:a"}
            )
            raise OSError("failure made up for the test")

    store = KeyValueState(partial(FolderClient, tmp_path), entries_per_call=2)
    store.write_epoch(
        make_status_updates(
            spark,
            *(make_history_row(segment_id, 0, 50.0) for segment_id in ("a", "A", "a ")),
        ),
        Epoch(0),
    )
    with pytest.raises(Exception, match="made up"):
        batch_df = make_status_updates(
            spark, make_history_row("a", 30, 5.0), make_history_row("A", 30, 5.0)
        ).coalesce(1)
        KeyValueState(partial(FailingClient, tmp_path)).write_epoch(batch_df, Epoch(1))
    segments_df = table(spark, [("a",), ("A",), ("a ",), ("b",)], "segment_id string")
    assert collect_sorted_rows(
        state.decode(store.entries(segments_df)), "segment_id", "avg_speed"
    ) == [("A", 50), ("a", 5), ("a ", 50)]


def test_folder_client_stores_all_keys_in_one_file(tmp_path):
    entries = {f"segment:{n}": str(n) for n in range(2000)}
    FolderClient(tmp_path).mset(entries)
    assert len(list(tmp_path.iterdir())) == 1
    assert FolderClient(tmp_path).mget(list(entries)) == [
        value.encode() for value in entries.values()
    ]


def test_folder_client_round_trips_edge_case_keys_and_values(tmp_path):
    keys = [
        "",
        "a",
        "A",
        "a ",
        "a\0",
        "a\0b",
        "\u00e9",
        "e\u0301",
        "1",
        "1.0",
        "01",
        "'",
        "../a",
        "long" * 5000,
    ]
    client = FolderClient(tmp_path / "new? #folder")
    assert client.mget(keys) == [None] * len(keys) and not list(tmp_path.iterdir())
    client.mset({})
    client.mset(dict.fromkeys(keys, "old"))
    client.mset(dict(zip(keys, keys)))
    assert client.mget([*keys, "missing", "a"]) == [*map(str.encode, keys), None, b"a"]
    assert client.mget([]) == []


def test_key_value_store_handles_null_and_duplicate_rows(spark, tmp_path):
    store = KeyValueState(partial(FolderClient, tmp_path))
    for entries in (
        [],
        [("segment:a", "1"), ("segment:a", "1"), ("segment:", ""), (None, "2")],
        [("segment:a", None)],
    ):
        store.load(table(spark, entries, schemas.STATE_ENTRY_SCHEMA))
    segments_df = table(spark, [("a",), ("a",), ("",), ("b",)], "segment_id string")
    assert collect_sorted_rows(store.entries(segments_df)) == [
        ("segment:", ""),
        ("segment:a", "1"),
        ("segment:a", "1"),
    ]


def test_folder_client_supports_concurrent_reads_and_writes(tmp_path):
    def write_and_verify(writer_id):
        client = FolderClient(tmp_path / "store")
        keys = [f"{writer_id}:{n}" for n in range(50)]
        for value in "abcde":
            client.mset(dict.fromkeys(["shared", *keys], value))
            shared_value, *writer_values = client.mget(["shared", *keys])
            assert shared_value and set(writer_values) == {value.encode()}

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write_and_verify, range(8)))


def test_jdbc_history_writes_idempotently_and_pushes_down_filters(spark):
    rows = [
        make_history_row("a", 0, 50.0),
        make_history_row("a", 30, 61.0, 2),
        make_history_row("a ", 0, NAN),
        make_history_row("b", 2 * SECONDS_PER_DAY, -INF),
        ("c",),
    ]
    with embedded_database(spark) as url:
        database = JdbcHistory(url, "windows")
        for batch in (rows[:1], rows, rows):
            database.write_epoch(make_status_updates(spark, *batch), Epoch(0))
        assert spark.read.jdbc(url, "windows").count() == 4
        assert repr(
            collect_sorted_rows(database.read(spark), *schemas.STATUS_COLUMNS)
        ) == repr([row[:6] for row in rows[:4]])

        filtered_df = database.read(spark, at(0), at(SECONDS_PER_DAY), "a")
        assert filtered_df.count() == 2
        assert collect_sorted_rows(
            summarise(filtered_df, at(0), at(SECONDS_PER_DAY), "day", "a")
        ) == [(at(0), "a", "clear", 55.5, 3)]
        plan = spark._jvm.PythonSQLUtils.explainString(
            filtered_df._jdf.queryExecution(), "formatted"
        )
        assert (
            "*EqualTo(segment_id,a)" in plan
            and "*GreaterThanOrEqual(start_micros" in plan
        )


def test_sql_history_job_runs_on_cluster_without_database_server(
    spark, tmp_path, monkeypatch
):
    def make_status_row(road, start, speed, status):
        return road, at(start), at(start + 60), speed, 1, status

    history_rows = [
        (*make_status_row("a", start, 50.0, "clear"), at(0))
        for start in (0, 0, 2 * SECONDS_PER_DAY)
    ]
    update_rows = [
        (0, *make_status_row("a", 30, 80.0, "clear")),
        (0, *make_status_row("a", 60, None, "clear")),
    ]
    update_rows += [(1, *make_status_row("A", 0, 10.0, None))] * 2
    folder = write_data_folder(
        tmp_path, status_history=history_rows, status_updates=update_rows
    )
    # Dummy master URL; nothing connects to it.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert collect_sorted_rows(sql_history_job(spark, folder)) == [
        (at(0), "A", "", 10.0, 1),
        (at(0), "a", "clear", 60.0, 3),
    ]


def test_sqlite_history_round_trips_values_and_retries_failed_batch_idempotently(
    spark, tmp_path
):
    segment_ids = ["a", "A", "a ", "\u00e9", "e\u0301", "1", "01", "o'clock"]
    rows = [
        (segment_id, at(0.000001), at(60), 50.5, 1, "") for segment_id in segment_ids
    ]
    rows += [
        ("b", at(2 * SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY + 60), speed, n, "slow")
        for n, speed in enumerate((NAN, INF, -INF))
    ]
    database = open_sql_history(f"sqlite:{tmp_path}/road history?.db", "order")
    database.write_epoch(make_status_updates(spark, *rows[:2]), Epoch(0))
    with closing(sqlite3.connect(tmp_path / "road history?.db")) as conn:
        conn.execute(
            "CREATE TRIGGER full BEFORE INSERT ON [order] BEGIN SELECT RAISE(ABORT, 'no room'); END"
        )
        with pytest.raises(PythonException, match="no room"):
            database.write_epoch(make_status_updates(spark, *rows[:3]), Epoch(0))
        conn.execute("DROP TRIGGER full")
        for _ in range(2):
            database.write_epoch(make_status_updates(spark, *rows), Epoch(0))
        assert conn.execute("SELECT count(*) FROM [order]").fetchall() == [(len(rows),)]

    assert sorted(
        map(repr, collect_sorted_rows(database.read(spark), *schemas.STATUS_COLUMNS))
    ) == sorted(map(repr, rows))
    assert database.read(spark, at(0), at(SECONDS_PER_DAY)).count() == len(segment_ids)
    for segment_id in segment_ids:
        assert collect_sorted_rows(
            database.read(spark, at(0), at(SECONDS_PER_DAY), segment_id), "segment_id"
        ) == [(segment_id,)]


def test_sqlite_table_supports_parallel_reads_and_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadpulse.sinks.sqlite.ROWS_PER_TASK", 3000)
    sqlite_table = SqliteTable(
        f"{tmp_path}/numbers.db", "staged", "id bigint, digit string", indexed="digit"
    )
    sqlite_table.append(
        spark.range(10_000, numPartitions=16).withColumn(
            "digit", (col("id") % 10).cast("string")
        )
    )
    stored_df = sqlite_table.read(spark)
    assert collect_sorted_rows(stored_df, "id") == [(n,) for n in range(10_000)]
    assert collect_sorted_rows(
        stored_df.groupBy(spark_partition_id()).count(), "count"
    ) == [(1000,), (3000,), (3000,), (3000,)]
    assert collect_sorted_rows(sqlite_table.read(spark, "id < 20", digit="7")) == [
        (7, "7"),
        (17, "7"),
    ]
    assert sqlite_table.read(spark, digit="none").isEmpty()
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        unmatched_df = spark.range(20_000).join(stored_df, "id", "anti")
        assert (
            "Broadcast"
            not in unmatched_df._jdf.queryExecution().executedPlan().toString()
        )


def test_scratch_database_is_cleaned_up_and_falls_back_to_memory_without_mount(
    spark, monkeypatch
):
    with scratch_database(spark) as url:
        open_sql_history(url, "windows").write_epoch(
            make_status_updates(spark, make_history_row("a", 0, 50.0)), Epoch(0)
        )
        db_path = Path(url.removeprefix("sqlite:"))
        assert db_path.exists()
    assert not db_path.parent.exists()

    monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    with scratch_database(spark) as url:
        assert url.startswith("jdbc:derby:memory:")
