"""Streaming jobs that run over a stored table until all of its rows are consumed.

The CLI runs the same jobs continuously against a topic, with a persistent checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, unix_micros, when

from roadpulse import schemas
from roadpulse.functions.times import (
    HOUR,
    timestamp_literal,
    period_number,
    period_start,
)
from roadpulse.operators.cleaning import clean
from roadpulse.operators.speeds import usual_speeds
from roadpulse.operators.state import LATEST_ORDER_COLUMNS, get_latest_windows
from roadpulse.plans.inputs import Inputs
from roadpulse.rules import StatusRules
from roadpulse.session import new_scratch_path
from roadpulse.sinks.table import EpochTable
from roadpulse.sources.formats import AvroFormat, JsonFormat
from roadpulse.streaming import feeds, summary, topics
from roadpulse.streaming.paced import catch_up
from roadpulse.streaming.replay import StreamReplay
from roadpulse.streaming.runner import UNBOUNDED_LATENESS_SECONDS, EndOfInput, StreamRun
from roadpulse.streaming.traffic import TrafficStores, start_traffic_job
from roadpulse.streaming.views import PingViews, View

DELIVERY_INTERVAL_SECONDS = 6 * HOUR
MIN_BATCH_CAP = 10_000
UNBOUNDED_LATENESS_RULES = StatusRules(lateness_seconds=UNBOUNDED_LATENESS_SECONDS)


def _create_backlog_runner(spark: SparkSession, name: str) -> tuple[StreamRun, str]:
    """Return a runner that processes all available data and stops, and a new output directory."""
    root = new_scratch_path(spark, name)
    return StreamRun(name, f"{root}/checkpoints"), root


def _create_replay_runner(spark: SparkSession, name: str) -> tuple[StreamRun, str]:
    """Return a runner that processes each replayed batch as it arrives, and a new output directory."""
    root = new_scratch_path(spark, name)
    return StreamRun(name, f"{root}/checkpoints", trigger_seconds=0), root


def _signal_end_of_input(spark: SparkSession, run: StreamRun) -> EndOfInput:
    """Signal end of input up front, which is safe because a stored table is read as a single batch."""
    end_of_input = run.end_of_input(spark)
    end_of_input.announce()
    return end_of_input


def _run_view_on_backlog(
    inputs: Inputs,
    build_view: Callable[..., View],
    *view_args: DataFrame,
    pings: DataFrame | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Run a view over an entire stream at once and return its table. Defaults to the stored pings."""
    runner, root = _create_backlog_runner(inputs.spark, build_view.__name__)
    pings = inputs.stream("pings") if pings is None else pings
    end_of_input = (
        _signal_end_of_input(inputs.spark, runner)
        if input_ended
        else runner.end_of_input(inputs.spark)
    )
    view = build_view(
        PingViews(clean(pings), inputs.segments, root, end_of_input, inputs.rules),
        *view_args,
    )
    view.start(runner).awaitTermination()
    return view.table.read()


def _run_view_on_replay(
    inputs: Inputs, build_view: Callable[[PingViews], View]
) -> DataFrame:
    """Replay the stored pings through a view in six-hour batches by arrival time, and return its table."""
    runner, root = _create_replay_runner(inputs.spark, build_view.__name__)
    replay = StreamReplay(
        inputs.table("pings"), period_number("received_at", DELIVERY_INTERVAL_SECONDS)
    )
    view = build_view(
        PingViews(
            clean(replay.stream()),
            inputs.segments,
            root,
            runner.end_of_input(inputs.spark),
            inputs.rules,
        )
    )
    replay.play(view.start(runner))
    return view.table.read()


def _with_delivery_start(df: DataFrame) -> DataFrame:
    return df.select(
        period_start("received_at", DELIVERY_INTERVAL_SECONDS).alias("delivery_start"),
        "*",
    ).drop("received_at")


def avro_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic job on the Avro topic and return the latest archived revision of each window.

    The job decodes, cleans, map-matches and windows the messages, then writes to the state, history and archive sinks.
    """
    inputs = Inputs(spark, data_dir)
    runner, root = _create_backlog_runner(spark, "avro_traffic")
    stores = TrafficStores(spark, root)
    messages = inputs.stream("avro_messages")
    start_traffic_job(
        messages, AvroFormat.from_file(), inputs.roads, stores.sinks(), runner
    ).awaitTermination()
    latest_revisions = get_latest_windows(
        stores.archive.read(), schemas.WINDOW_KEY, ("epoch_id", *LATEST_ORDER_COLUMNS)
    )
    return latest_revisions.select(*schemas.STATUS_COLUMNS)


def json_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic job on the JSON topic without the archive sink and return each road's final state.

    ``history_windows`` is the number of distinct windows the job wrote to history for that road.
    """
    inputs = Inputs(spark, data_dir)
    runner, root = _create_backlog_runner(spark, "json_traffic")
    stores = TrafficStores(spark, root)
    messages = inputs.stream("json_messages")
    start_traffic_job(
        messages, JsonFormat(), inputs.roads, stores.sinks(archive=False), runner
    ).awaitTermination()
    window_counts = (
        stores.history.read()
        .groupBy("segment_id")
        .agg(count_distinct("window_start").alias("history_windows"))
    )
    return (
        stores.state.states()
        .select(*schemas.STATE_COLUMNS)
        .join(window_counts, "segment_id")
    )


def traffic_job_restart(
    spark: SparkSession, data_dir: str, *, stop_at: str = "2025-01-01T00:00"
) -> DataFrame:
    """Run the traffic job on messages received before ``stop_at``, restart it on the rest, and return the archive.

    The second run restores the first run's offsets, open windows and watermark from the checkpoint.
    """
    inputs = Inputs(spark, data_dir)
    runner, root = _create_backlog_runner(spark, "restarted_traffic")
    replay = StreamReplay(
        inputs.table("avro_messages"), col("received_at") >= timestamp_literal(stop_at)
    )

    def run_once(delivery_index: int) -> list[int]:
        """Run a new query over one replayed batch and return the IDs of its non-empty epochs."""
        replay.deliver(delivery_index)
        sinks = TrafficStores(spark, root).sinks()
        query = start_traffic_job(
            replay.stream(), AvroFormat.from_file(), inputs.roads, sinks, runner
        )
        query.awaitTermination()
        return [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    first_run_epochs = run_once(0)
    run_once(1)
    replay.remove()
    run_no = when(col("epoch_id").isin(first_run_epochs), 1).otherwise(2)
    return (
        TrafficStores(spark, root)
        .archive.read()
        .select(run_no.alias("run_no"), *schemas.STATUS_COLUMNS)
    )


def stream_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of window revisions from replaying pings in six-hour batches.

    One row per batch and updated window. A window accepts pings until the watermark passes its end.
    """
    return _with_delivery_start(
        _run_view_on_replay(Inputs(spark, data_dir), PingViews.revisions)
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and roads updated per batch when pings are replayed in six-hour batches.

    One row per batch that updated at least one window.
    """
    return _run_view_on_replay(Inputs(spark, data_dir), PingViews.batch_metrics)


def stream_late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings dropped from a window as late data when replayed in six-hour batches.

    Each row includes the watermark that excluded the ping and the number of windows it missed.
    """
    return _with_delivery_start(
        _run_view_on_replay(Inputs(spark, data_dir), PingViews.late_pings)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window once, after the watermark finalises it.

    Windows in the last two minutes are still open when the input is exhausted, so they remain in checkpointed state.
    """
    return _run_view_on_backlog(
        Inputs(spark, data_dir), PingViews.closed_windows, input_ended=False
    )


def stream_speed_against_baseline(
    spark: SparkSession, data_dir: str, *, usual_before: str = "2024-12-31"
) -> DataFrame:
    """Compare live five-minute speeds with the historical baseline for the same road and hour.

    One row per road and interval. A ``speed_ratio`` well below 1 indicates unusually slow traffic.
    """
    inputs = Inputs(spark, data_dir, UNBOUNDED_LATENESS_RULES)
    speeds = _run_view_on_backlog(
        inputs, PingViews.speeds, usual_speeds(inputs.measured_windows, usual_before)
    )
    return speeds.drop("yyyymmdd")


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised after three consecutive congested minutes and cleared when congestion ends.

    One row per alert; ``cleared_at`` is null while it is open. A minute with no known status resets the consecutive
    count but does not clear an open alert.
    """
    return _run_view_on_backlog(
        Inputs(spark, data_dir, UNBOUNDED_LATENESS_RULES), PingViews.alerts
    ).drop("yyyymmdd")


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's pings into sessions.

    One row per session. A session continues while pings are at most five minutes apart, regardless of arrival order.
    """
    return _run_view_on_backlog(
        Inputs(spark, data_dir, UNBOUNDED_LATENESS_RULES), PingViews.sessions
    )


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position and road for each vehicle.

    One row per vehicle, taken from its latest ping with valid coordinates.
    """
    return _run_view_on_backlog(Inputs(spark, data_dir), PingViews.positions)


def stream_dedup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road status from the Avro topic after deduplicating pings.

    Pings are duplicates if vehicle, time, position and speed match. Each window is written once it is final.
    """
    inputs = Inputs(spark, data_dir)
    pings = AvroFormat.from_file().decode(inputs.stream("avro_messages"))
    return _run_view_on_backlog(inputs, PingViews.dedup_status, pings=pings)


def stream_rate_limited_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the Avro topic in capped batches, by default the larger of 10,000 messages and a tenth of the topic.

    One row per partition, counting messages consumed and clean pings stored. Rerun with the same ``folder`` to resume.
    """
    messages = Inputs(spark, data_dir).table("avro_messages")
    if cap is None:
        cap = max(MIN_BATCH_CAP, (messages.count() + 9) // 10)
    root = folder or new_scratch_path(spark, "catch_up")
    landing_sink = topics.LandingSink(spark, root, AvroFormat.from_file())
    catch_up(messages, cap, f"{root}/checkpoint", landing_sink.write_epoch)
    return landing_sink.report()


def stream_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile pings from the JSON and Avro topics to validate a migration between the formats.

    Pings are joined on vehicle and event time, and must arrive within two minutes of each other. Unmatched JSON pings
    have null Avro columns.
    """
    inputs = Inputs(spark, data_dir)
    runner, root = _create_backlog_runner(spark, "topic_pairs")
    end_of_input = _signal_end_of_input(spark, runner)
    pairs_table = EpochTable(spark, f"{root}/pairs", topics.PAIR_SCHEMA)
    json_pings = clean(JsonFormat().decode(inputs.stream("json_messages")))
    avro_pings = clean(AvroFormat.from_file().decode(inputs.stream("avro_messages")))
    runner.start(
        topics.join_topics(json_pings, avro_pings, end_of_input),
        pairs_table.write_epoch,
    ).awaitTermination()
    return pairs_table.read()


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally update an hourly summary from the revision stream. Rerun with the same ``folder`` to resume.

    One row per hour, road and status, aggregated over the latest revision of each window.
    """
    root = folder or new_scratch_path(spark, "hourly_summary")
    runner = StreamRun("hourly_summary", f"{root}/checkpoints")
    table = summary.HourlySummary(spark, root)
    runner.start(
        Inputs(spark, data_dir).stream("status_history"), table.write_epoch
    ).awaitTermination()
    return table.read().drop("yyyymmdd")


def state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full snapshot whenever a poll of the state store detects a change.

    One row per message and road. Polls are replayed in order, one per batch.
    """
    polls = Inputs(spark, data_dir).table("state_polls")
    runner, root = _create_replay_runner(spark, "snapshot_feed")
    replay = StreamReplay(polls, unix_micros("polled_at"))
    feed = feeds.SnapshotFeed(spark, root)
    replay.play(runner.start(replay.stream(), feed.write_epoch))
    return feed.read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road status changes in each epoch of updates.

    One row per change, with the old and new status. Epochs are replayed in order, one per batch.
    """
    inputs = Inputs(spark, data_dir)
    runner, root = _create_replay_runner(spark, "status_changes")
    replay = StreamReplay(inputs.table("status_updates"), col("epoch_id"))
    feed = feeds.StatusChangeFeed(spark, root)
    feed.seed(inputs.states)
    replay.play(runner.start(replay.stream(), feed.write_epoch))
    return feed.read()
