"""Multi-batch streaming tests. Unless noted otherwise, the query is restarted for every micro-batch."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from roadpulse import schemas
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.windows import compute_window_status
from roadpulse.plans.streams import stream_rate_limited_catch_up
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.table import EpochTable
from roadpulse.sources.formats import AvroFormat
from roadpulse.streaming import alerts, feeds, status, summary, topics, vehicles
from roadpulse.streaming.paced import catch_up
from roadpulse.streaming.progress import ProgressLog
from roadpulse.streaming.replay import StreamReplay
from roadpulse.streaming.runner import UNBOUNDED_LATENESS_SECONDS, EndOfInput, StreamRun
from roadpulse.streaming.traffic import (
    TrafficStores,
    streaming_window_status,
    start_traffic_job,
)
from roadpulse.streaming.views import PingViews
from tests.made_up import (
    AVRO_FRAME_HEADER,
    NAN,
    at,
    encode_avro_record,
    collect_sorted_rows,
    table,
    make_history_row,
)

MATCHED_PING_SCHEMA = f"{schemas.LANDED_PING_SCHEMA}, segment_id string"


def ping(second, speed=10.0, vehicle="v", arrival=0, offset=0):
    return 0, offset, vehicle, at(second), 1.0, 2.0, speed, "a", at(arrival), "a"


def message(second, speed, latitude=1.0, offset=0):
    return (
        b"v",
        AVRO_FRAME_HEADER
        + encode_avro_record("v", at(second).isoformat(), latitude, 2.0, speed, "a"),
        0,
        offset,
        at(0),
    )


class FileStreamSource:
    """A Parquet file streaming source that tests can append rows to."""

    def __init__(self, spark, folder, ddl=MATCHED_PING_SCHEMA):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.ddl = ddl
        self.stream = spark.readStream.schema(ddl).parquet(self.path)

    def put(self, *rows):
        table(self.spark, rows, self.ddl).coalesce(1).write.parquet(
            self.path, mode="append"
        )


@pytest.fixture
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def roads(spark):
    return RoadIndex(table(spark, [("a", 1, 1.0, 2.0)], schemas.SEGMENT_SCHEMA))


@pytest.fixture
def run(tmp_path):
    return StreamRun("under_test", str(tmp_path))


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def end(spark, tmp_path):
    return EndOfInput(spark, f"{tmp_path}/end")


def test_window_updates_and_late_pings_without_query_restart(spark, tmp_path, roads):
    batches = [
        [message(10, 60.0), message(9000, 60.0, latitude=50.0)],
        [message(20, 10.0)],
        [message(150, 50.0)],
        [message(25, 20.0)],
        [message(-40, 5.0), (None, b"junk made up for the test")],
    ]
    messages_df = table(
        spark,
        [(n, *row) for n, batch in enumerate(batches) for row in batch],
        f"n int, {schemas.MESSAGE_SCHEMA}",
    )
    replay = StreamReplay(messages_df, col("n"))
    stores = TrafficStores(spark, str(tmp_path))
    sinks = [*stores.sinks(), stores.metrics, stores.snapshots]
    query = start_traffic_job(
        replay.stream(),
        AvroFormat.from_file(),
        roads,
        sinks,
        StreamRun("job", str(tmp_path), 0),
    )
    replay.play(query)

    expected_updates = [
        (0, at(-30), 60.0, 1),
        (0, at(0), 60.0, 1),
        (1, at(-30), 35.0, 2),
        (1, at(0), 35.0, 2),
        (2, at(120), 50.0, 1),
        (2, at(150), 50.0, 1),
        (3, at(0), 30.0, 3),
    ]
    for store in (stores.history, stores.archive):
        assert (
            collect_sorted_rows(
                store.read(), "epoch_id", "window_start", "avg_speed", "vehicle_count"
            )
            == expected_updates
        )
    assert collect_sorted_rows(stores.state.states()) == [
        ("a", 30.0, 3, "slow", at(60), 3)
    ]
    assert collect_sorted_rows(stores.metrics.read(), "epoch_id", "row_count") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(
        stores.snapshots.feed.read(), "message_no", "avg_speed"
    ) == [
        (1, 60.0),
        (2, 35.0),
        (3, 50.0),
        (4, 30.0),
    ]
    assert [
        progress.stateOperators[0].numRowsTotal
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 2, 4, 3, 3]


def test_batch_interrupted_between_sinks_completes_on_restart(
    spark, tmp_path, roads, run
):
    class FailingSink:
        def write_epoch(self, updates_df, epoch):
            raise OSError("failure made up for the test")

    def run_job(*sinks):
        start_traffic_job(
            source.stream, AvroFormat.from_file(), roads, sinks, run
        ).awaitTermination()

    source = FileStreamSource(spark, tmp_path / "inbox", schemas.MESSAGE_SCHEMA)
    stores = TrafficStores(spark, f"{tmp_path}/stores")
    source.put(message(10, 60.0))
    with pytest.raises(StreamingQueryException):
        run_job(stores.state, stores.history, FailingSink(), stores.archive)
    assert (stores.history.read().count(), stores.archive.read().count()) == (2, 0)

    source.put(message(20, 10.0))
    run_job(*TrafficStores(spark, f"{tmp_path}/stores").sinks())
    for store in (stores.history, stores.archive):
        assert collect_sorted_rows(store.read(), "epoch_id", "vehicle_count") == [
            (0, 1),
            (0, 1),
            (1, 2),
            (1, 2),
        ]
    files = set((tmp_path / "stores").rglob("*"))
    run_job(*stores.sinks())
    assert set((tmp_path / "stores").rglob("*")) == files


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, inbox):
    sink = EpochTable(spark, f"{tmp_path}/log", "speed float")
    inbox.put(ping(10))
    for query_name in ("first", "second", "second"):
        StreamRun(query_name, str(tmp_path)).start(
            inbox.stream, sink.write_epoch
        ).awaitTermination()
    assert sink.read().count() == 2


def test_finalised_windows_are_written_once(spark, tmp_path, inbox, run):
    sink = EpochTable(spark, f"{tmp_path}/log", schemas.STATUS_SCHEMA)
    results = []
    for batch in ([ping(10), ping(149)], [ping(20), ping(150)], [ping(15), ping(180)]):
        inbox.put(*batch)
        run.start(
            streaming_window_status(inbox.stream), sink.write_epoch
        ).awaitTermination()
        results.append(collect_sorted_rows(sink.read(), "window_end", "vehicle_count"))
    assert results == [[], [(at(30), 2)], [(at(30), 2), (at(60), 3)]]


def test_pings_are_deduplicated_across_batches(spark, tmp_path, inbox, run, end):
    sink = EpochTable(spark, f"{tmp_path}/log", schemas.STATUS_SCHEMA)
    for batch in (
        [ping(10, 0.0), ping(10, 0.0), ping(140, NAN)],
        [ping(10, -0.0), ping(10, 30.0), ping(140, NAN)],
        [],
    ):
        inbox.put(*batch)
        if not batch:
            end.announce()
        run.start(
            status.compute_deduplicated_status(inbox.stream, end), sink.write_epoch
        ).awaitTermination()
    assert collect_sorted_rows(sink.read(), "window_start", "vehicle_count") == [
        (at(-30), 2),
        (at(0), 2),
        (at(90), 1),
        (at(120), 1),
    ]


def test_late_pings_are_recorded_with_missed_window_count(spark, tmp_path, inbox, run):
    for batch in ([ping(150), ping(-999)], [ping(30), ping(29), ping(900)], [ping(30)]):
        inbox.put(*batch)
        late_sink = status.LatePings(spark, f"{tmp_path}/late")
        run.start(inbox.stream, late_sink.write_epoch).awaitTermination()
    assert collect_sorted_rows(
        late_sink.read(), "watermark", "event_time", "windows_lost"
    ) == [
        (at(30), at(29), 1),
        (at(780), at(30), 2),
    ]


def test_late_pings_and_next_watermark_are_computed_in_single_scan(spark, tmp_path):
    late_sink = status.LatePings(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    late_sink.write_epoch(table(spark, [ping(150)], MATCHED_PING_SCHEMA), Epoch(0))
    late_sink.write_epoch(
        table(spark, [ping(29), ping(900.000001)], MATCHED_PING_SCHEMA).mapInArrow(
            count_rows, MATCHED_PING_SCHEMA
        ),
        Epoch(1),
    )
    assert collect_sorted_rows(late_sink.read(), "event_time") == [
        (at(29),)
    ] and collect_sorted_rows(late_sink.progress.read()) == [(at(900.000001),)]
    assert rows_read.value == 2


def test_late_empty_and_null_event_time_batches_leave_watermark_unchanged(
    spark, tmp_path
):
    late_sink = status.LatePings(spark, str(tmp_path))
    late_df = table(spark, [ping(0, vehicle=None)] * 2, MATCHED_PING_SCHEMA)
    empty_df = late_df.repartition(2).filter("speed < 0")
    batches = [
        table(spark, [ping(900)], MATCHED_PING_SCHEMA),
        late_df.limit(0),
        empty_df,
        table(spark, [(0, 0, "v")], MATCHED_PING_SCHEMA),
        late_df,
    ]
    for epoch_id, batch_df in enumerate(batches):
        late_sink.write_epoch(batch_df, Epoch(epoch_id))
        assert collect_sorted_rows(late_sink.progress.read()) == [(at(900),)]
    assert (
        collect_sorted_rows(late_sink.read(), "watermark", "vehicle_id", "windows_lost")
        == [(at(780), None, 2)] * 2
    )


def test_batch_interrupted_after_writing_late_pings_advances_watermark_on_retry(
    spark, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("failure made up for the test")

    late_sink = status.LatePings(spark, str(tmp_path))
    batch_df = table(spark, [ping(29), ping(900)], MATCHED_PING_SCHEMA)
    late_sink.write_epoch(table(spark, [ping(150)], MATCHED_PING_SCHEMA), Epoch(0))
    monkeypatch.setattr(late_sink.progress, "rewrite", fail)
    with pytest.raises(OSError, match="made up"):
        late_sink.write_epoch(batch_df, Epoch(1))
    for _ in range(2):
        status.LatePings(spark, str(tmp_path)).write_epoch(batch_df, Epoch(1))
    assert collect_sorted_rows(late_sink.read(), "watermark", "event_time") == [
        (at(30), at(29))
    ]
    assert collect_sorted_rows(late_sink.progress.read()) == [(at(900),)]


def test_late_pings_view_projects_only_stored_columns(spark, tmp_path, run, end):
    source = FileStreamSource(spark, tmp_path / "inbox", schemas.LANDED_PING_SCHEMA)
    view = PingViews(
        source.stream,
        table(spark, [("a", 1, 1.0, 2.0)], schemas.SEGMENT_SCHEMA),
        str(tmp_path),
        end,
    ).late_pings()
    assert set(view.rows.columns) < set(view.table.read().columns)
    for batch in ([ping(150)], [ping(29, vehicle=None)] * 2):
        source.put(*batch)
        view.start(run).awaitTermination()
    assert (
        collect_sorted_rows(view.table.read())
        == [(at(0), at(30), None, at(29), 10.0, "a", 1)] * 2
    )


def test_live_speeds_are_upserted(spark, tmp_path, inbox, run):
    baseline_df = table(
        spark,
        [("a", 0, 40.0)],
        "segment_id string, hour_of_day int, usual_speed double",
    )
    speed_sink = status.SpeedComparison(spark, f"{tmp_path}/speeds", baseline_df)
    for batch in ([ping(0, 10.0), ping(-1, 50.0)], [ping(299, 30.0), ping(5, 0.0)]):
        inbox.put(*batch)
        run.start(
            status.compute_live_speeds(inbox.stream, 120),
            speed_sink.write_epoch,
            "update",
        ).awaitTermination()
    assert collect_sorted_rows(
        speed_sink.read(), "window_start", "pings", "speed_ratio"
    ) == [(at(-300), 1, None), (at(0), 2, 0.5)]


@pytest.mark.parametrize("minutes_per_batch", [2, 5])
def test_alerts_are_independent_of_batch_boundaries(spark, tmp_path, minutes_per_batch):
    # One character per minute: "C" = congested, "s" = slow, "?" = null status, space = no row.
    status_by_code = {"C": "congested", "s": "slow", "?": None}
    timeline = "CC?CC CCC? CCCCsCCC"
    minute_rows = [
        ("a", at(60 * n), status_by_code[code])
        for n, code in enumerate(timeline)
        if code in status_by_code
    ]
    for batch_start in range(0, len(minute_rows), minutes_per_batch):
        batch_df = table(
            spark,
            minute_rows[batch_start : batch_start + minutes_per_batch],
            "segment_id string, window_start timestamp, status string",
        )
        for _ in range(2):
            alert_sink = alerts.CongestionAlerts(spark, str(tmp_path))
            alert_sink.write_epoch(batch_df, Epoch(batch_start))
    assert collect_sorted_rows(
        alert_sink.read(), "congested_since", "raised_at", "cleared_at"
    ) == [
        (at(6 * 60), at(9 * 60), at(16 * 60)),
        (at(16 * 60), at(19 * 60), None),
    ]


def test_out_of_order_ping_merges_two_sessions(spark, tmp_path, inbox, run, end):
    sink = EpochTable(spark, f"{tmp_path}/log", vehicles.SESSION_SCHEMA)
    for batch in (
        [ping(0), ping(600, 20.0), ping(900.000001, NAN)],
        [ping(300, NAN), ping(-(10**8))],
        [],
    ):
        inbox.put(*batch)
        if not batch:
            end.announce()
        run.start(
            vehicles.sessions(inbox.stream, end, UNBOUNDED_LATENESS_SECONDS),
            sink.write_epoch,
        ).awaitTermination()
    assert collect_sorted_rows(sink.read(), "last_ping", "pings", "avg_speed") == [
        (at(-(10**8)), 1, 10.0),
        (at(600), 3, 15.0),
        (at(900.000001), 1, None),
    ]


def test_late_ping_does_not_overwrite_newer_vehicle_position(
    spark, tmp_path, inbox, run, roads
):
    positions = vehicles.VehiclePositions(spark, f"{tmp_path}/positions", roads)
    for batch in (
        [ping(60, vehicle=vehicle_id) for vehicle_id in "uvw"],
        [ping(30, vehicle="u"), ping(90, vehicle="v")],
    ):
        inbox.put(*batch)
        run.start(
            vehicles.get_latest_pings(inbox.stream), positions.write_epoch, "update"
        ).awaitTermination()
    assert collect_sorted_rows(
        positions.read(), "vehicle_id", "event_time", "segment_id"
    ) == [
        ("u", at(60), "a"),
        ("v", at(90), "a"),
        ("w", at(60), "a"),
    ]


def test_topic_join_matches_across_batches_and_evicts_expired_state(
    spark, tmp_path, inbox, run, end
):
    avro_source = FileStreamSource(spark, tmp_path / "avro")
    sink = EpochTable(spark, f"{tmp_path}/log", topics.PAIR_SCHEMA)
    batches = [
        ([ping(1, offset=1), ping(2, offset=2)], [ping(9)]),
        (
            [ping(3, arrival=900, offset=3)],
            [
                ping(1, arrival=120, offset=7),
                ping(2, arrival=121),
                ping(9, arrival=900),
            ],
        ),
    ]
    for json_pings, avro_pings in batches:
        inbox.put(*json_pings)
        avro_source.put(*avro_pings)
        query = run.start(
            topics.join_topics(
                inbox.stream, avro_source.stream, end, lateness_seconds=60
            ),
            sink.write_epoch,
        )
        query.awaitTermination()
    assert collect_sorted_rows(
        sink.read(), "json_offset", "avro_offset", "same_reading"
    ) == [(1, 7, True), (2, None, None)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_topic_join_returns_all_matches_for_date_only_timestamps(
    spark, tmp_path, inbox, run, end
):
    avro_source = FileStreamSource(spark, tmp_path / "avro")
    sink = EpochTable(spark, f"{tmp_path}/log", topics.PAIR_SCHEMA)
    inbox.put(*(ping(0, offset=n) for n in range(20)))
    avro_source.put(ping(0, offset=0), ping(0, offset=1))
    run.start(
        topics.join_topics(inbox.stream, avro_source.stream, end), sink.write_epoch
    ).awaitTermination()
    assert collect_sorted_rows(sink.read(), "json_offset", "avro_offset") == list(
        itertools.product(range(20), range(2))
    )


def test_hourly_summary_excludes_superseded_rows(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "inbox", schemas.HISTORY_SCHEMA)
    batches = [
        [
            make_history_row("a", 0, NAN),
            make_history_row("a", 30, 30.0, 2, stored=90),
            make_history_row("b", 0, 5.0),
            make_history_row("a", -30, 5.0),
        ],
        [make_history_row("a", 0, 40.0, 3, stored=90), make_history_row("a", 30, 70.0)],
    ]
    for batch in batches:
        source.put(*batch)
        hourly_summary = summary.HourlySummary(spark, str(tmp_path))
        run.start(source.stream, hourly_summary.write_epoch).awaitTermination()
    assert collect_sorted_rows(
        hourly_summary.read(),
        "agg_time",
        "segment_id",
        "status",
        "avg_speed_agg",
        "total_vehicles",
    ) == [
        (at(-3600), "a", "congested", 5.0, 1),
        (at(0), "a", "slow", 35.0, 5),
        (at(0), "b", "congested", 5.0, 1),
    ]


@pytest.mark.parametrize("polls_per_batch", [1, 3])
def test_snapshots_are_emitted_only_on_change(spark, tmp_path, polls_per_batch):
    base_state = {"segment:a": '{"avg_speed": 0.0}'}
    states = [
        base_state,
        {"segment:a": '{"x": 1, "avg_speed": -0.0}'},
        {"lock:a": "{}"},
        base_state,
        base_state | {"segment:b": "{}"},
        base_state,
    ]
    for batch_start in range(0, len(states), polls_per_batch):
        polls = [
            (at(n), *entry)
            for n in range(batch_start, batch_start + polls_per_batch)
            for entry in states[n].items()
        ]
        for _ in range(2):
            feed = feeds.SnapshotFeed(spark, str(tmp_path))
            feed.write_epoch(
                table(spark, polls, schemas.STATE_POLL_SCHEMA), Epoch(batch_start)
            )
    assert collect_sorted_rows(
        feed.read(), "message_no", "polled_at", "segment_id"
    ) == [
        (1, at(0), "a"),
        (2, at(4), "a"),
        (2, at(4), "b"),
        (3, at(5), "a"),
    ]


@pytest.mark.parametrize("failing_step", ["write_text", "move_remaining"])
def test_snapshot_is_emitted_exactly_once_after_failed_write(
    spark, tmp_path, monkeypatch, failing_step
):
    def make_poll(second, speed):
        return table(
            spark,
            [(at(second), "segment:a", f'{{"avg_speed": {speed}}}')],
            schemas.STATE_POLL_SCHEMA,
        )

    def fail(*_):
        raise OSError("made up for the test")

    feed = feeds.SnapshotFeed(spark, str(tmp_path))
    feed.write_epoch(make_poll(0, 10), Epoch(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(feed.folder, failing_step, fail)
        feed.write_epoch(make_poll(1, 20), Epoch(1))
    for second, speed in [(1, 20), (2, 20), (3, 10)]:
        feed.write_epoch(make_poll(second, speed), Epoch(second))
    assert collect_sorted_rows(feed.read(), "message_no", "polled_at") == [
        (1, at(0)),
        (2, at(1)),
        (3, at(3)),
    ]


def test_status_change_feed_resumes_from_last_status_instead_of_seed(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path / "inbox", schemas.UPDATE_SCHEMA)
    for epoch_id, speed in enumerate([50.0, 60.0, 30.0]):
        source.put((epoch_id, *make_history_row("a", 0, speed)))
        feed = feeds.StatusChangeFeed(spark, str(tmp_path))
        feed.seed(table(spark, [("a", "slow")], "segment_id string, status string"))
        run.start(source.stream, feed.write_epoch).awaitTermination()
    assert collect_sorted_rows(feed.read(), "epoch_id", "old_status", "new_status") == [
        (0, "slow", "clear"),
        (2, "clear", "slow"),
    ]


def test_rate_limited_batches_preserve_offset_order_per_partition(spark, tmp_path):
    partition_offsets = (
        [(0, n * n) for n in range(20)]
        + [(1, 10**12 + n) for n in range(3)]
        + [(2, n) for n in range(7)]
    )
    batches = []

    def record_batch(batch_df, epoch):
        batches.append(collect_sorted_rows(batch_df, "msg_partition", "msg_offset"))

    backlog_df = table(
        spark,
        [(None, None, *position) for position in partition_offsets],
        schemas.MESSAGE_SCHEMA,
    )
    catch_up(backlog_df, 8, str(tmp_path), record_batch)
    assert list(map(len, batches)) == [8, 8, 8, 6]
    assert (
        sorted(itertools.chain(*batches), key=lambda position: position[0])
        == partition_offsets
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_rate_limited_backlog_is_ingested_exactly_once_after_interruption(
    spark, tmp_path
):
    def make_backlog(size):
        return table(
            spark,
            [message(n, 1.0, offset=3 * n) for n in range(size)],
            schemas.MESSAGE_SCHEMA,
        )

    def fail_after_second_batch(batch_df, epoch):
        landing_sink.write_epoch(batch_df, epoch)
        if epoch.number == 1:
            raise OSError("failure made up for the test")

    landing_sink = topics.LandingSink(
        spark, f"{tmp_path}/landed", AvroFormat.from_file()
    )
    with pytest.raises(OSError):
        catch_up(make_backlog(12), 5, f"{tmp_path}/checkpoint", fail_after_second_batch)
    for _ in range(2):
        catch_up(
            make_backlog(16), 4, f"{tmp_path}/checkpoint", landing_sink.write_epoch
        )
    assert collect_sorted_rows(landing_sink.pings.read(), "msg_offset") == [
        (3 * n,) for n in range(16)
    ]
    assert collect_sorted_rows(landing_sink.batches.read(), "batch_id", "messages") == [
        (0, 5),
        (1, 5),
        (2, 4),
        (3, 2),
    ]


def test_pre_1970_events_match_batch_results_and_late_rows_are_recorded(
    spark, tmp_path, inbox
):
    sink = EpochTable(spark, f"{tmp_path}/log", schemas.STATUS_SCHEMA)
    progress = ProgressLog(spark, f"{tmp_path}/progress")
    first_batch = [ping(10), ping(-56 * 366 * 86400 + 7)]
    for batch in (first_batch, [ping(-600)]):
        inbox.put(*batch)
        runner = StreamRun("job", str(tmp_path), state_partitions=3)
        progress.follow(
            query := runner.start(
                streaming_window_status(inbox.stream), sink.write_epoch, "update"
            )
        )
    assert collect_sorted_rows(sink.read()) == collect_sorted_rows(
        compute_window_status(table(spark, first_batch, MATCHED_PING_SCHEMA))
    )
    assert collect_sorted_rows(
        progress.read(), "epoch_id", "input_rows", "late_rows"
    ) == [(0, 2, 0), (1, 1, 2)]
    state_operator = query.lastProgress.stateOperators[0]
    assert (
        state_operator.numShufflePartitions == 3
        and "rocksdbPutCount" in state_operator.customMetrics
    )


def test_rate_limit_affects_only_batch_size(spark, data_root):
    uncapped_df, capped_df = (
        stream_rate_limited_catch_up(spark, f"{data_root}/sf0.001", cap=cap)
        for cap in (None, 200)
    )
    assert collect_sorted_rows(capped_df) == collect_sorted_rows(
        uncapped_df.withColumn("largest_batch", lit(200))
    )


def test_large_index_is_not_rebroadcast_per_batch(spark, tmp_path, run):
    segment_rows = [(f"{n}:{'long name' * 2000}", n, 1.0 + n, 2.0) for n in range(40)]
    road_index = RoadIndex(table(spark, segment_rows, schemas.SEGMENT_SCHEMA))
    assert road_index.layers[0].size > 10 << 20 and road_index.layers[0].broadcast
    source = FileStreamSource(spark, tmp_path / "pings", schemas.LANDED_PING_SCHEMA)
    sink = EpochTable(spark, f"{tmp_path}/log", MATCHED_PING_SCHEMA)
    source.put(ping(0)[:-1])
    query = run.start(road_index.matched(source.stream), sink.write_epoch)
    query.awaitTermination()
    assert collect_sorted_rows(sink.read(), "segment_id") == [segment_rows[0][:1]]
    plan = query._jsq.explainInternal(False)
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a function that simulates a cluster with the given core count and shuffle partitions unset."""

    def simulate_cluster(cores):
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        spark.conf.unset("spark.sql.shuffle.partitions")

    return simulate_cluster


@pytest.mark.parametrize(
    "cores, partitions", [(2, 32), (12, 48), (200, 512), (1000, 1000)]
)
def test_state_partitions_scale_with_cluster_size(
    spark, run, cluster, cores, partitions
):
    cluster(cores)
    assert run._partitions(spark) == str(partitions)


def test_batch_metrics_use_few_state_partitions_on_small_cluster(
    spark, tmp_path, inbox, run, cluster
):
    cluster(2)
    metrics = TrafficStores(spark, str(tmp_path)).metrics
    inbox.put(ping(10), ping(40))
    query = run.start(
        streaming_window_status(inbox.stream), metrics.write_epoch, "update"
    )
    query.awaitTermination()
    assert collect_sorted_rows(metrics.read(), "row_count", "segments_updated") == [
        (3, 1)
    ]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 32


def test_state_partition_count_is_preserved_when_cluster_scales_up(
    spark, tmp_path, inbox, run, cluster
):
    sink = EpochTable(spark, f"{tmp_path}/log", schemas.STATUS_SCHEMA)
    for cores in (2, 12):
        cluster(cores)
        inbox.put(ping(10))
        query = run.start(
            streaming_window_status(inbox.stream), sink.write_epoch, "update"
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 32
    assert collect_sorted_rows(sink.read(), "window_start", "vehicle_count") == [
        (at(s), n) for s in (-30, 0) for n in (1, 2)
    ]


def test_state_partitions_are_coalesced_into_fewer_tasks(
    spark, tmp_path, inbox, run, cluster
):
    def record_batch(batch_df, epoch):
        task_counts.append(batch_df.rdd.getNumPartitions())
        metrics.write_epoch(batch_df, epoch)

    cluster(1)
    spark.conf.set("spark.sql.shuffle.partitions", "14")
    metrics = TrafficStores(spark, str(tmp_path)).metrics
    task_counts = []
    for seconds in (range(0, 900, 30), range(870, 1200, 30)):
        inbox.put(*map(ping, seconds))
        query = run.start(streaming_window_status(inbox.stream), record_batch, "update")
        query.awaitTermination()
    assert collect_sorted_rows(
        metrics.read(), "epoch_id", "row_count", "segments_updated"
    ) == [(0, 31, 1), (1, 12, 1)]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 14
    assert task_counts == [4, 4]


def test_stateless_stream_is_not_coalesced(inbox, run, cluster):
    cluster(1)
    repartitioned_df = inbox.stream.repartition(14)
    task_counts = []
    inbox.put(*map(ping, range(30)))
    run.start(
        repartitioned_df,
        lambda batch_df, _: task_counts.append(batch_df.rdd.getNumPartitions()),
    ).awaitTermination()
    assert task_counts == [14]


def test_window_updates_are_cached_and_counted_in_single_pass(
    spark, tmp_path, inbox, run
):
    def record_batch(batch_df, epoch):
        batch_df.sparkSession.sparkContext.setJobGroup(
            f"after-{epoch.label}", "the work on a finished batch"
        )
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        sink.write_epoch(batch_df, epoch)

    sink = EpochTable(spark, f"{tmp_path}/log", schemas.STATUS_SCHEMA)
    aqe_settings = []
    inbox.put(ping(10))
    query = run.start(streaming_window_status(inbox.stream), record_batch, "update")
    query.awaitTermination()
    assert collect_sorted_rows(sink.read(), "window_start", "vehicle_count") == [
        (at(-30), 1),
        (at(0), 1),
    ]
    assert (
        aqe_settings == ["true"]
        and query.lastProgress.stateOperators[0].numRowsUpdated == 2
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1
