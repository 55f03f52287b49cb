"""Source tables in a data directory and the intermediate DataFrames shared across plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import history, tracks
from roadpulse.operators.cleaning import clean
from roadpulse.operators.matching import RoadIndex
from roadpulse.operators.state import decode
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.sources.tables import read_table, stream_table


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    rules: StatusRules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("road_segments")

    @cached_property
    def roads(self) -> RoadIndex:
        return RoadIndex(self.segments, self.rules.radius_km)

    @cached_property
    def clean_pings(self) -> DataFrame:
        return clean(self.table("pings"))

    @cached_property
    def matched_pings(self) -> DataFrame:
        return self.roads.matched(self.clean_pings)

    @cached_property
    def track_points(self) -> DataFrame:
        return tracks.track_points(self.clean_pings)

    @cached_property
    def passages(self) -> DataFrame:
        return tracks.passages(self.track_points, self.roads)

    @cached_property
    def moves(self) -> DataFrame:
        return tracks.moves(self.passages)

    @cached_property
    def history(self) -> DataFrame:
        return self.table("status_history")

    @cached_property
    def latest_windows(self) -> DataFrame:
        return history.latest_revisions(self.history)

    @cached_property
    def measured_windows(self) -> DataFrame:
        return history.measured_windows(self.history)

    @cached_property
    def states(self) -> DataFrame:
        return decode(self.table("state_entries"))
