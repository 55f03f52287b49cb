"""Spark session settings that results depend on, and shared storage for intermediate data."""

from __future__ import annotations

import sys
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from roadpulse.files import WorkFolder

REQUIRED_SETTINGS = {
    # Use UTC for timestamps without an offset and for all hour, day and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Skew join handling and output file sizing both require adaptive query execution.
    "spark.sql.adaptive.enabled": "true",
}

# Defaults, applied only when not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join keys across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and expensive to process, so even a 1 MB micro-batch benefits from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch of the traffic job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialised_tables: weakref.WeakKeyDictionary[DataFrame, WorkFolder] = (
    weakref.WeakKeyDictionary()
)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session that may have been started elsewhere."""
    defaults = {
        key: value
        for key, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the advisory partition size within a ``with`` block, unless it is already set on the session.

    Spark then coalesces fewer shuffle partitions per task. Use this for tasks that sort, where rows take many times
    their shuffle size in memory.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return overriding(spark, {key: spark.conf.get(key, None) or "16m"})


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, a written table gives Spark accurate size statistics, so later joins broadcast it only
    when it is small. The table is deleted by ``release_materialised`` or when the application exits.
    If the DataFrame is already materialised, this returns a view of it without writing.
    """
    if rows in _materialised_tables:
        return rows.select("*")
    spark = rows.sparkSession
    folder = WorkFolder(spark, new_scratch_path(spark, "step"))
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder.path)
    folder.remove_at_exit()
    materialised = spark.read.schema(rows.schema).parquet(folder.path)
    _materialised_tables[materialised] = folder
    return materialised


def release_materialised(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialise``, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialised_tables.pop(table, None):
            folder.remove()


def ensure_deterministic(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame if needed so that repeated reads return the same rows.

    Deterministic projections and filters over a file scan are already repeatable, so they are returned as a view.
    """
    plan = source = rows._jdf.queryExecution().analyzed()
    while source.nodeName() in ("Project", "Filter", "CollectMetrics"):
        source = source.child()
    is_file_scan = source.nodeName() == "LogicalRelation" and rows.inputFiles()
    return (
        rows.select("*") if is_file_scan and plan.deterministic() else materialise(rows)
    )


def materialise_and_measure(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialised DataFrame followed by the values of aggregate metrics computed in the same pass."""
    observation = Observation()
    materialised = materialise(
        rows.observe(
            observation, *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        )
    )
    values = observation.get
    return materialised, *(values[f"m{i}"] for i in range(len(metrics)))


def write_and_count(
    write: Callable[[DataFrame], object], rows: DataFrame, condition: Column
) -> int:
    """Call ``write`` on ``rows`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    write(rows.observe(observation, count_if(condition).alias("count")))
    # Spark drops observed metrics when it prunes an empty branch of the plan, so fall back to a separate count.
    return (
        observation.get["count"]
        if observation._jo.getRow().length()
        else rows.filter(condition).count()
    )


def write_and_observe(
    write: Callable[[DataFrame], object], rows: DataFrame, metric: Column
) -> object:
    """Like ``write_and_count``, but return the value of an arbitrary aggregate."""
    observation = Observation()
    write(rows.observe(observation, metric.alias("value")))
    return (
        observation.get["value"]
        if observation._jo.getRow().length()
        else rows.agg(metric).first()[0]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
