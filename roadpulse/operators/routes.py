"""Frequent route mining: find road sequences that many vehicles drive from end to end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from roadpulse.functions.times import HOUR, seconds_between
from roadpulse.operators.ordered import with_time_slice, with_row_index
from roadpulse.operators.quantiles import compute_exact_quantiles
from roadpulse.session import materialise, materialise_and_measure, release_materialised

MIN_VEHICLES = 5
MIN_SEGMENTS = 3
MOVES_PER_PASS = 8


def mine_frequent_routes(
    passages: DataFrame,
    min_vehicles: int = MIN_VEHICLES,
    moves_per_pass: int = MOVES_PER_PASS,
) -> DataFrame:
    """Find the maximal routes driven by at least ``min_vehicles`` vehicles with no jumps or repeated roads.

    Every subroute of a frequent route is frequent (the Apriori property), so a run starts at each passage and grows by
    a few moves per pass while its route stays frequent. No trip is collected in one task, and route length is unbounded.
    """
    passages = materialise(
        passages.select(
            "vehicle_id", "segment_id", "entered_at", "next_entry", "driven"
        )
    )
    indexed = with_row_index(
        with_time_slice(passages, "entered_at", HOUR),
        ["vehicle_id"],
        ["entered_at"],
        "position",
    )
    moves = indexed.filter("driven")
    next_moves = materialise(_collect_next_moves(moves, moves_per_pass))
    runs = moves.select(
        "vehicle_id", "position", array("segment_id").alias("route"), "entered_at"
    )
    pass_results, has_extendable_runs = [], True
    while has_extendable_runs:
        extended_runs = materialise(_extend_runs(runs, next_moves))
        vehicle_counts = extended_runs.groupBy("route").agg(
            count_distinct("vehicle_id").alias("vehicles")
        )
        is_extendable = col("added") == moves_per_pass
        frequent_runs, has_extendable_runs = materialise_and_measure(
            extended_runs.join(
                vehicle_counts.filter(col("vehicles") >= min_vehicles), "route"
            ),
            count_if(is_extendable),
        )
        release_materialised(extended_runs)
        pass_results.append(frequent_runs)
        runs = frequent_runs.filter(is_extendable)
    release_materialised(passages, next_moves)
    return _filter_maximal_routes(
        reduce(DataFrame.union, pass_results).filter(size("route") >= MIN_SEGMENTS)
    )


def _collect_next_moves(moves: DataFrame, max_moves: int) -> DataFrame:
    """Collect up to ``max_moves`` consecutive moves from each vehicle position, stopping at the first gap."""
    return (
        moves.withColumn("offset", explode(sequence(lit(0), lit(max_moves - 1))))
        .groupBy("vehicle_id", (col("position") - col("offset")).alias("position"))
        .agg(sort_array(collect_list(struct("offset", "next_entry.*"))).alias("ahead"))
        .withColumn(
            "ahead", F.filter("ahead", lambda move, index: move["offset"] == index)
        )
        .filter(size("ahead") > 0)
    )


def _extend_runs(runs: DataFrame, next_moves: DataFrame) -> DataFrame:
    """Extend each run by every prefix of its next moves that repeats no road; ``added`` is the prefix length."""
    num_added = col("index") + 1
    return (
        runs.join(next_moves, ["vehicle_id", "position"])
        .select("*", posexplode("ahead.event_time").alias("index", "reached_at"))
        .select(
            "vehicle_id",
            (col("position") + num_added).alias("position"),
            concat("route", F.slice("ahead.segment_id", 1, num_added)).alias("route"),
            "entered_at",
            seconds_between("entered_at", "reached_at").alias("seconds"),
            num_added.alias("added"),
        )
        .filter(size(array_distinct("route")) == size("route"))
    )


def _filter_maximal_routes(runs: DataFrame) -> DataFrame:
    """Summarise the maximal routes. Any non-maximal route is a prefix or suffix of a frequent route one road longer."""
    routes = runs.select("route", "vehicles").distinct()
    subroute_length = size("route") - 1
    subroutes = routes.select(
        explode(
            array(
                F.slice("route", 1, subroute_length),
                F.slice("route", 2, subroute_length),
            )
        ).alias("route")
    )
    maximal_runs = materialise(
        runs.join(subroutes.distinct(), "route", "anti").select(
            "route", "vehicles", "seconds"
        )
    )
    return compute_exact_quantiles(
        maximal_runs, ["route", "vehicles"], col("seconds"), {"median_seconds": 0.5}
    ).select(
        array_join("route", ">").alias("route"),
        size("route").alias("segments"),
        col("value_count").alias("runs"),
        "vehicles",
        "median_seconds",
    )
