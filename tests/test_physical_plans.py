"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, rand, when

from roadpulse import schemas
from roadpulse.operators import matching
from roadpulse.operators.grid import explode_to_nearby_cells
from roadpulse.operators.history import summarise
from roadpulse.operators.matching import RoadIndex
from roadpulse.plans import feeds, history, status
from roadpulse.session import overriding, get_shared_folder
from roadpulse.sinks.history import HistoryTable
from tests.made_up import at, table, make_history_row


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_nodes(df, node_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during a test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_road_status_plan_has_one_shuffle_no_python_udfs_and_pruned_columns(
    spark, data_root, scale
):
    df = status.segment_window_status(spark, f"{data_root}/{scale}")
    plan = get_physical_plan(df)
    assert (
        count_plan_nodes(df, "Exchange"),
        count_plan_nodes(df, "BroadcastHashJoin"),
    ) == (1, 1)
    assert "Python" not in plan and "partial_avg" in plan and plan.count("RLIKE") == 1
    assert (
        "ReadSchema: struct<timestamp_text:string,latitude:double,longitude:double,speed:double>"
        in plan
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_each_message_is_decoded_once_without_a_shuffle(spark, data_root, scale):
    avro_df, json_df = (
        ingest(spark, f"{data_root}/{scale}")
        for ingest in (feeds.avro_ingest, feeds.json_ingest)
    )
    assert (
        count_plan_nodes(avro_df, "ArrowEvalPython")
        == get_physical_plan(json_df).count("from_json")
        == 1
    )
    assert (
        count_plan_nodes(avro_df, "Exchange")
        == count_plan_nodes(json_df, "Exchange")
        == 0
    )


def test_stored_pings_are_encoded_once_and_written_once(spark, data_root, written):
    feeds.avro_schema_upgrade(spark, f"{data_root}/sf0.001")
    (topic_df,) = [df for df in written if "msg_value" in df.columns]
    assert count_plan_nodes(topic_df, "ArrowEvalPython") == 1
    assert (
        "ReadSchema: struct<vehicle_id:string,received_at:timestamp>"
        in get_physical_plan(topic_df)
    )


def test_published_messages_are_sorted_once(spark, data_root, written):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feeds.avro_schema_upgrade(spark, f"{data_root}/sf0.001")
        plan = get_physical_plan(written[-1].select("msg_value", "msg_offset"))
    assert (
        len(re.findall(r"^\(\d+\) Sort\n.*msg_value.*\n.*slice", plan, re.MULTILINE))
        == 1
    )


def test_history_queries_use_predicate_pushdown_and_partition_pruning(
    spark, sample_dir, tmp_path
):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_physical_plan(history.history_summary_minute(spark, sample_dir)),
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(segment_id",
            "GreaterThanOrEqual(window_start",
            "LessThanOrEqual(window_end",
        )
    )

    history_table = HistoryTable(spark, str(tmp_path))
    date_range = ("2024-11-05", "2024-12-05")
    history_table.load(
        table(spark, [make_history_row("a", 0, 1.0)], schemas.HISTORY_SCHEMA)
    )
    (partition_filters,) = re.findall(
        "PartitionFilters: .*",
        get_physical_plan(
            summarise(history_table.months_between(*date_range), *date_range)
        ),
    )
    assert ">= 202411" in partition_filters and "<= 202412" in partition_filters


def test_latest_revision_query_pushes_date_range_below_aggregation(spark, sample_dir):
    one_day_summary = history.history_summary_corrected(
        spark, sample_dir, start="2024-11-05", end="2024-11-06"
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(one_day_summary)
    )
    assert (
        "GreaterThanOrEqual(window_start" in pushed_filters
        and "LessThanOrEqual(window_start" in pushed_filters
    )


def test_road_index_respects_session_broadcast_threshold(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            not RoadIndex(table(spark, [("a", 1, 0.0, 0.0)], schemas.SEGMENT_SCHEMA))
            .layers[0]
            .broadcast
        )


def test_skew_join_splits_hot_cell_when_index_exceeds_broadcast_limit(spark):
    index = RoadIndex(
        table(spark, [("bridge", 1, 0.0, 0.0)], schemas.SEGMENT_SCHEMA),
        broadcast_limit_bytes=0,
    )
    spread_degrees = when(col("id") % 4 > 0, 1e-4).otherwise(80.0)
    pings = spark.range(0, 100_000, 1, 16).select(
        (rand(1) * spread_degrees).alias("latitude"),
        (rand(2) * spread_degrees).alias("longitude"),
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overriding(spark, low_threshold_conf):
        counts = index.match(pings).groupBy("segment_id").count()
        assert dict(counts.collect())["bridge"] == 75_000
    assert "skew=true" in get_physical_plan(
        counts
    ) and "Broadcast" not in get_physical_plan(counts)


def test_duplicates_of_one_window_are_written_by_multiple_tasks(spark, tmp_path):
    start = lit(at(0))
    duplicates = spark.range(0, 50_000, 1, 8).select(
        lit("bridge"), start, start, rand(1), "id", lit("slow"), start
    )
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        HistoryTable(spark, str(tmp_path)).load(
            duplicates.toDF(*schemas.HISTORY_COLUMNS)
        )
    assert len(list(tmp_path.glob("yyyymm=202501/*.parquet"))) >= 4


def test_dense_cell_candidates_are_limited_before_shuffle(spark):
    exploded_df = explode_to_nearby_cells(
        table(spark, [("a", 1, 0.0, 0.0), ("b", 2, 0.0, 0.0)], schemas.SEGMENT_SCHEMA),
        1.0,
        0.5,
    )
    assert re.search(
        r"row_number\(\), 129, Partial",
        get_physical_plan(matching._build_candidate_lists(exploded_df, 0.5, 128)),
    )


def test_shared_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
