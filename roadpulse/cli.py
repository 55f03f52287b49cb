"""The command line: streaming jobs, requests, store maintenance and the ready-made plans."""

from __future__ import annotations

import inspect
import json
import logging
import sys
import time
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from pkgutil import resolve_name
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.files import Folder
from roadpulse.functions.times import SUMMARY_LEVELS, as_utc
from roadpulse.operators import history, state
from roadpulse.operators.cleaning import clean
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.speeds import usual_speeds
from roadpulse.operators.windows import compute_window_status
from roadpulse.plans.catalogue import PLANS
from roadpulse.rules import StatusRules
from roadpulse.session import build_session, materialise
from roadpulse.sinks.console import ConsolePreview
from roadpulse.sinks.database import JdbcHistory
from roadpulse.sinks.history import RETENTION_MONTHS, WindowTable
from roadpulse.sinks.key_value import KeyValueState
from roadpulse.sinks.publish import publish, with_received_micros
from roadpulse.sinks.table import EpochTable, ParquetTable
from roadpulse.sources.formats import (
    FRAMINGS,
    AvroFormat,
    AvroVersions,
    JsonFormat,
    MessageFormat,
)
from roadpulse.sources.topics import STARTING_OFFSETS, FolderTopic, KafkaTopic
from roadpulse.streaming.paced import catch_up
from roadpulse.streaming.progress import ProgressLog
from roadpulse.streaming.runner import StreamRun
from roadpulse.streaming.topics import PAIR_SCHEMA, LandingSink, join_topics
from roadpulse.streaming.traffic import (
    DEFAULT_TRIGGER_SECONDS,
    TrafficStores,
    start_traffic_job,
)
from roadpulse.streaming.views import VIEW_NAMES, PingViews, View

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def avro_job(spark: SparkSession, args: Namespace) -> None:
    """Turn Avro messages into road status, and keep the state, history and archive up to date."""
    _run_streaming_job(spark, args, _build_avro_format(args))


def json_job(spark: SparkSession, args: Namespace) -> None:
    """Turn JSON messages into road status, and keep the state and history up to date."""
    _run_streaming_job(spark, args, JsonFormat())


def _run_streaming_job(
    spark: SparkSession, args: Namespace, wire_format: MessageFormat
) -> None:
    rules = _build_status_rules(args)
    stores = TrafficStores(spark, args.stores, args.state_policy)
    if args.changes:
        stores.changes.seed(stores.state.states())
    optional_sinks = (
        (args.key_value_client, KeyValueState(args.key_value_client)),
        (args.jdbc_url, _get_jdbc_history(args)),
        (args.snapshots, stores.snapshots),
        (args.changes, stores.changes),
        (args.metrics, stores.metrics),
        (args.console, ConsolePreview()),
    )
    sinks = [
        *stores.sinks(archive=args.archive),
        *(sink for wanted, sink in optional_sinks if wanted),
    ]
    roads = _roads(spark, args)
    run = _build_stream_run(args, args.command.__name__)
    messages = _read_message_stream(spark, args, run, args.topic)
    query = start_traffic_job(
        messages,
        wire_format,
        roads,
        sinks,
        run,
        rules,
        plausible_only=args.plausible_only,
    )
    _follow(spark, args, query)


def _follow(spark: SparkSession, args: Namespace, query: StreamingQuery) -> None:
    if args.metrics:
        ProgressLog(spark, f"{args.stores}/progress/{query.name}").follow(query)
    query.awaitTermination()


def live_view(spark: SparkSession, args: Namespace) -> None:
    """Keep one further view of a topic up to date, such as alerts or vehicle positions."""
    run = _build_stream_run(args, args.view)
    pings = clean(
        _build_wire_format(args).decode(
            _read_message_stream(spark, args, run, args.topic)
        )
    )
    views = PingViews(
        pings,
        _read_segments(spark, args),
        args.stores,
        run.end_of_input(spark),
        _build_status_rules(args),
    )
    if args.view == "speeds":
        measured = history.measured_windows(
            TrafficStores(spark, args.stores).history.read()
        )
        view = views.speeds(usual_speeds(measured, run.first_started_at(spark)))
    else:
        view = getattr(views, args.view)()
    _maintain_view(view, run, args)


def _maintain_view(view: View, run: StreamRun, args: Namespace) -> None:
    wait = partial(_follow, view.rows.sparkSession, args)
    if args.input_ended:
        view.finish(run, wait)
    else:
        wait(view.start(run))


def land(spark: SparkSession, args: Namespace) -> None:
    """Store the clean pings of a topic exactly once; --max-per-batch paces a backlog."""
    run = _build_stream_run(args, "landing")
    landing = LandingSink(spark, f"{args.stores}/landed", _build_wire_format(args))
    if args.brokers:
        _follow(
            spark,
            args,
            run.start(
                _read_message_stream(spark, args, run, args.topic), landing.write_epoch
            ),
        )
        return
    topic = FolderTopic(
        args.topic, run.first_started_at(spark) if args.start == "latest" else None
    )
    while True:
        catch_up(
            topic.read(spark),
            args.max_per_batch or sys.maxsize,
            run.checkpoint,
            landing.write_epoch,
        )
        if args.once:
            return
        time.sleep(args.trigger_seconds)


def reconcile_topics(spark: SparkSession, args: Namespace) -> None:
    """Pair the pings of a JSON topic with those of an Avro topic as they arrive."""
    run = _build_stream_run(args, "topic_pairs")
    avro = _build_avro_format(args)
    json_pings = clean(
        JsonFormat().decode(_read_message_stream(spark, args, run, args.json_topic))
    )
    avro_pings = clean(avro.decode(_read_message_stream(spark, args, run, args.topic)))
    table = EpochTable(spark, f"{args.stores}/topic_pairs", PAIR_SCHEMA)
    _maintain_view(
        View(join_topics(json_pings, avro_pings, run.end_of_input(spark)), table),
        run,
        args,
    )


def publish_pings(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of pings as Avro messages keyed by vehicle."""
    topic = (
        KafkaTopic(args.brokers, args.topic)
        if args.brokers
        else FolderTopic(args.topic)
    )
    pings = with_received_micros(_read_pings(spark, args))
    avro = _build_avro_format(args)
    rejected = publish(
        pings, topic, avro.versions[-1] if args.schema_versions else avro
    )
    print(f"rejected {rejected} pings")


def summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise a range of the history by minute, hour or day."""
    if args.jdbc_url:
        stored = _get_jdbc_history(args).read(spark, args.start, args.end, args.segment)
    else:
        stored = _open_existing_stores(spark, args).history.months_between(
            args.start, args.end
        )
    return history.summarise(
        stored,
        args.start,
        args.end,
        args.level,
        args.segment,
        latest_only=args.latest_only,
        weighted=args.weighted,
    )


def board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every listed road with its current status."""
    return state.build_dashboard(
        _read_segments(spark, args), state.decode(_read_state(spark, args))
    )


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold the current state into messages for clients."""
    entries = _read_state(spark, args)
    segments = _read_segments(spark, args)
    return state.build_snapshot_messages(
        entries, segments, args.type, args.roads_per_page or None
    )


def _read_state(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.key_value_client:
        return materialise(
            KeyValueState(args.key_value_client).entries(_read_segments(spark, args))
        )
    return _open_existing_stores(spark, args).state.read()


def _get_jdbc_history(args: Namespace) -> JdbcHistory:
    return JdbcHistory(args.jdbc_url, args.jdbc_table, args.jdbc_options)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of the history from stored pings."""
    rules = _build_status_rules(args)
    matched = _roads(spark, args).matched(clean(_read_pings(spark, args)))
    TrafficStores(spark, args.stores).history.backfill(
        compute_window_status(matched, rules), args.start, args.end
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Take the rows whose term has run out from the history."""
    revisions = _open_existing_stores(spark, args).history
    revisions.expire(args.run_date, args.months)
    _print_replaced_files_size(revisions)


def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Merge the files that batches have left in each hour of the archive."""
    archive = _open_existing_stores(spark, args).archive
    print(f"compacted {len(archive.compact())} hours")
    _print_replaced_files_size(archive)


def _print_replaced_files_size(table: ParquetTable) -> None:
    folder, size = table.replaced_files()
    print(
        f"{size} bytes of replaced files are kept in {folder}; delete that folder to free them"
    )


def compact_history(spark: SparkSession, args: Namespace) -> None:
    """Write each window's latest revision to the table 'windows' beside the history."""
    revisions = _open_existing_stores(spark, args).history
    revisions.recover()
    WindowTable(spark, f"{args.stores}/windows").load(revisions.read())


def rebuild_state(spark: SparkSession, args: Namespace) -> None:
    """Write the state anew from the history as it stood at a moment."""
    stores = _open_existing_stores(spark, args)
    stores.history.recover()
    stores.state.load(state.get_entries_as_of(stores.history.read(), args.moment))


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made plans over a data folder."""
    return PLANS[args.plan](spark, args.data, **args.parameters)


def _open_existing_stores(spark: SparkSession, args: Namespace) -> TrafficStores:
    """A missing table reads as an empty one, so a mistyped path would otherwise go unnoticed."""
    if not args.stores:
        raise ValueError("name --stores, or an external store to read from")
    stores = TrafficStores(spark, args.stores)
    if not stores.history.folder.exists():
        raise FileNotFoundError(f"{args.stores} holds no history")
    return stores


def _build_stream_run(args: Namespace, default_name: str) -> StreamRun:
    trigger_seconds = None if args.once else args.trigger_seconds
    return StreamRun(
        args.name or default_name,
        args.checkpoints,
        trigger_seconds,
        args.state_partitions,
    )


def _read_message_stream(
    spark: SparkSession, args: Namespace, run: StreamRun, topic: str
) -> DataFrame:
    if args.brokers:
        return KafkaTopic(args.brokers, topic, args.start, args.max_per_batch).stream(
            spark
        )
    since = run.first_started_at(spark) if args.start == "latest" else None
    return FolderTopic(topic, since, args.max_per_batch).stream(spark)


def _build_avro_format(args: Namespace) -> AvroFormat | AvroVersions:
    if args.schema_versions:
        return AvroVersions(args.schema_versions)
    return AvroFormat.from_file(args.schema_file, args.framing)


def _build_wire_format(args: Namespace) -> MessageFormat:
    return JsonFormat() if args.format == "json" else _build_avro_format(args)


def _read_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SEGMENT_SCHEMA).parquet(args.segments)


def _roads(spark: SparkSession, args: Namespace) -> RoadIndex:
    if not args.road_index:
        return RoadIndex(_read_segments(spark, args), args.radius_km)
    if not Folder(spark, args.road_index).exists():
        RoadIndex(_read_segments(spark, args), args.radius_km).save(args.road_index)
    roads = RoadIndex.load(spark, args.road_index)
    if roads.radius_km != args.radius_km:
        raise ValueError(
            f"{args.road_index} was built for a radius of {roads.radius_km} km"
        )
    return roads


def _read_pings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.PING_SCHEMA).parquet(args.pings)


def _build_status_rules(args: Namespace) -> StatusRules:
    return StatusRules(
        **{rule.name: getattr(args, rule.name) for rule in fields(StatusRules)}
    )


def _add_stores(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stores", required=True, help="folder of the state, history and archive"
    )


def _add_stores_to_read(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stores",
        help="folder of the state and history; not needed with an external store",
    )


def _add_segments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--segments", required=True, help="Parquet table of road segments"
    )


def _add_road_index(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--road-index",
        help="folder that keeps the index between runs; name a new one for new roads",
    )


def _add_pings(parser: ArgumentParser) -> None:
    parser.add_argument("--pings", required=True, help="Parquet table of pings")


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )


def _add_range(parser: ArgumentParser) -> None:
    for bound in ("--start", "--end"):
        parser.add_argument(
            bound,
            required=True,
            type=as_utc,
            help="ISO time; UTC unless it has an offset",
        )


def _add_rules(parser: ArgumentParser) -> None:
    for rule in fields(StatusRules):
        flag = "--" + rule.name.replace("_", "-")
        parser.add_argument(
            flag,
            type=type(rule.default),
            default=rule.default,
            help="default: %(default)s",
        )


def _add_topic(parser: ArgumentParser) -> None:
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic",
        required=True,
        help="Kafka topic, or without --brokers a folder of messages",
    )


def _add_avro(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema-file", help="Avro schema of a message; default: the packaged one"
    )
    parser.add_argument("--framing", choices=FRAMINGS, default="framed")
    parser.add_argument(
        "--schema-versions",
        type=json.loads,
        help="for a mixed topic: schema files by id, as JSON",
    )


def _add_format(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=("avro", "json"), default="avro")
    _add_avro(parser)


def _add_stream(parser: ArgumentParser) -> None:
    _add_topic(parser)
    _add_stores(parser)
    parser.add_argument(
        "--checkpoints",
        required=True,
        help="the job resumes from the folder with its name in here",
    )
    parser.add_argument("--name", help="name of the streaming query")
    parser.add_argument(
        "--start",
        choices=STARTING_OFFSETS,
        default="earliest",
        help="where the very first run begins",
    )
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        help="messages; from a folder files, except for land",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state; the first run fixes it",
    )
    parser.add_argument(
        "--metrics",
        action="store_true",
        help="also keep figures per batch, such as late rows",
    )


def _add_input_ended(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input-ended",
        action="store_true",
        help="work off what is there, then close everything",
    )


def _add_jdbc(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="a SQL database that holds a second copy of the history"
    )
    parser.add_argument("--jdbc-table", default="status_history")
    parser.add_argument(
        "--jdbc-options",
        type=json.loads,
        default={},
        help="Spark's JDBC options, as JSON",
    )


def _add_job(parser: ArgumentParser) -> None:
    for add in (
        _add_stream,
        _add_segments,
        _add_road_index,
        _add_rules,
        _add_jdbc,
        _add_key_value,
    ):
        add(parser)
    parser.add_argument(
        "--state-policy", choices=state.POLICIES, default=state.LAST_WRITE
    )
    parser.add_argument(
        "--plausible-only", action="store_true", help="leave out implausible speeds"
    )
    parser.add_argument("--archive", action=BooleanOptionalAction)
    parser.add_argument(
        "--snapshots",
        action="store_true",
        help="also keep a feed of changed state snapshots",
    )
    parser.add_argument(
        "--changes",
        action="store_true",
        help="also keep a feed of the roads that change status",
    )
    parser.add_argument(
        "--console",
        action="store_true",
        help="also print the first 50 updates of each batch",
    )


def _add_key_value(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key-value-client",
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="opens clients of a key-value store that holds a second copy of the state; there the last write wins",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        for add in option_groups:
            add(added)
        return added

    command(avro_job, _add_job, _add_avro).set_defaults(archive=True)
    command(json_job, _add_job).set_defaults(
        archive=False, start="latest", trigger_seconds=0
    )
    options = command(
        live_view, _add_stream, _add_format, _add_segments, _add_rules, _add_input_ended
    )
    options.add_argument("view", choices=VIEW_NAMES)
    command(land, _add_stream, _add_format)
    command(reconcile_topics, _add_stream, _add_avro, _add_input_ended).add_argument(
        "--json-topic", required=True
    )
    command(publish_pings, _add_pings, _add_topic, _add_avro)

    options = command(summary, _add_stores_to_read, _add_jdbc, _add_range, _add_output)
    options.add_argument("--level", choices=SUMMARY_LEVELS, default="minute")
    options.add_argument("--segment", help="one road's id; default: all roads")
    options.add_argument(
        "--latest-only", action="store_true", help="leave out superseded revisions"
    )
    options.add_argument(
        "--weighted",
        action="store_true",
        help="weight each window's speed by its pings",
    )
    command(board, _add_stores_to_read, _add_key_value, _add_segments, _add_output)
    options = command(
        snapshot, _add_stores_to_read, _add_key_value, _add_segments, _add_output
    )
    options.add_argument(
        "--type",
        choices=(state.INITIAL_STATE, state.TRAFFIC_UPDATE),
        default=state.INITIAL_STATE,
    )
    options.add_argument(
        "--roads-per-page",
        type=int,
        default=state.ROADS_PER_PAGE,
        help="0: a whole district",
    )

    command(
        backfill,
        _add_stores,
        _add_pings,
        _add_segments,
        _add_road_index,
        _add_range,
        _add_rules,
    )
    options = command(expire, _add_stores)
    options.add_argument("--run-date", required=True, type=date.fromisoformat)
    options.add_argument("--months", type=int, default=RETENTION_MONTHS)
    command(compact_archive, _add_stores)
    command(compact_history, _add_stores)
    command(rebuild_state, _add_stores).add_argument(
        "--moment", required=True, type=as_utc
    )

    options = command(plan, _add_output)
    options.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of those listed below"
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n\n".join(
        f"{name}\n{indent(inspect.getdoc(job), '    ')}" for name, job in PLANS.items()
    )
    options.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    options.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the plan's keyword arguments, as JSON",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = args.command(build_session(f"roadpulse {args.command.__name__}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
