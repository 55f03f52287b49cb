"""Hourly summary that is updated incrementally as its underlying windows are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_trunc,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from roadpulse import schemas
from roadpulse.functions.times import HOUR, day_key, add_seconds
from roadpulse.operators.history import latest_revisions
from roadpulse.session import cached
from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.keyed import KeyedTable
from roadpulse.sinks.table import ParquetTable

_GROUP_KEYS = ["agg_time", "segment_id"]


class HourlySummary(KeyedTable):
    """Aggregates the latest revision of each window by hour, regardless of arrival order or batching.

    Each batch is appended to a log, from which the affected (hour, segment) groups are recomputed. Old values are
    never subtracted, so a superseded NaN or status has no effect on the result.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "agg_time timestamp, segment_id string, status string, windows bigint, avg_speed_agg double, "
            "total_vehicles bigint, yyyymmdd int"
        )
        super().__init__(spark, f"{path}/summary", schema, _GROUP_KEYS, ["yyyymmdd"])
        self.windows = ParquetTable(
            spark,
            f"{path}/windows",
            f"{schemas.HISTORY_SCHEMA}, yyyymmdd int",
            ["yyyymmdd"],
        )

    def write_epoch(self, revisions: DataFrame, epoch: Epoch) -> None:
        day = day_key("window_start").alias("yyyymmdd")
        hour = date_trunc("hour", "window_start").alias("agg_time")
        self.windows.append(latest_revisions(revisions).select("*", day), epoch.label)

        days, hours = zip(
            *revisions.select(day, unix_seconds(hour)).distinct().collect()
        )
        first_hour, last_hour = (
            timestamp_seconds(lit(agg_fn(hours))) for agg_fn in (min, max)
        )
        affected_revisions = (
            self.windows.read([(yyyymmdd,) for yyyymmdd in set(days)])
            .filter(
                (col("window_start") >= first_hour)
                & (col("window_start") < add_seconds(last_hour, HOUR))
            )
            .select("*", hour)
            .join(revisions.select(hour, "segment_id").distinct(), _GROUP_KEYS, "semi")
        )
        summary = (
            latest_revisions(affected_revisions)
            .groupBy(hour, "segment_id", "status", day)
            .agg(
                count("*").alias("windows"),
                avg("avg_speed").alias("avg_speed_agg"),
                F.sum("vehicle_count").alias("total_vehicles"),
            )
        )
        with cached(summary) as cached_summary:
            self.upsert(cached_summary, epoch.label)
