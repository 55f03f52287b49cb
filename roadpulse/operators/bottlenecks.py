"""Trace jam propagation between segments and rank the segments where jams originate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from roadpulse.functions.numbers import clamp, is_finite
from roadpulse.functions.status import is_plausible
from roadpulse.functions.times import MINUTE, seconds_between
from roadpulse.operators.congestion import find_jam_episodes
from roadpulse.operators.network import (
    explode_active_periods,
    with_start_period,
    jam_node,
    with_connected_component,
)
from roadpulse.operators.ordered import SLICE_COLUMN, with_row_index
from roadpulse.operators.quantiles import compute_exact_quantiles, value_bin
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.session import materialise


def jams_with_delay(
    windows: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Return jams with ``delay_seconds``: the time lost relative to free-flow speed, weighted by ping count.

    Free-flow speed is the segment's 85th percentile speed, floored at the congestion threshold.
    """
    windows = materialise(windows)
    speed = col("avg_speed")
    p85_speeds = compute_exact_quantiles(
        windows.filter(is_plausible(speed)), ["segment_id"], speed, {"fast": 0.85}
    )
    free_flow_speed = greatest("fast", lit(rules.slow_above))
    delay_fraction = when(
        is_finite(speed), clamp(1 - speed / free_flow_speed, 0.0, 1.0)
    ).otherwise(0.0)
    delay = delay_fraction * rules.slide_seconds * greatest("vehicle_count", lit(0))
    return find_jam_episodes(
        windows.join(p85_speeds, "segment_id", "left").withColumn(
            "delay_seconds", delay
        ),
        ["delay_seconds"],
    )


def trace_jam_propagation(
    jams: DataFrame,
    links: DataFrame,
    segments: DataFrame,
    max_lag_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Return each jam on a known segment with its parent jam, if any, and the root of its propagation chain.

    A jam can propagate to an upstream or downstream neighbour while it is active and within ``max_lag_seconds`` of
    its start. Among several candidates, the parent is the one with the most vehicle moves between the two segments.
    """
    nodes = materialise(
        jams.join(segments.select("segment_id", "ord"), "segment_id").withColumn(
            "node", jam_node()
        )
    )
    undirected_edges = (
        links.select("from_segment", "to_segment", "moves")
        .union(links.select("to_segment", "from_segment", "moves"))
        .groupBy(
            col("from_segment").alias("segment_id"),
            col("to_segment").alias("cause_segment"),
        )
        .agg(F.sum("moves").alias("moves"))
        .filter(col("moves") > 0)
    )
    candidates = explode_active_periods(nodes).select(
        "period", "node", "segment_id", "episode_start", "episode_end"
    )
    lag = seconds_between("cause_start", "episode_start")
    parents = materialise(
        with_start_period(nodes)
        .join(undirected_edges, "segment_id")
        .join(
            candidates.toDF(
                "period", "cause", "cause_segment", "cause_start", "cause_end"
            ),
            ["cause_segment", "period"],
        )
        .filter(
            (lag > 0)
            & (lag <= max_lag_seconds)
            & (col("episode_start") <= col("cause_end"))
        )
        .groupBy("node")
        .agg(
            F.max(struct("moves", "cause", "cause_segment", "cause_start")).alias(
                "parent"
            )
        )
        .select("node", "parent.cause", "parent.cause_segment", "parent.cause_start")
    )
    # A parent always starts before its children, so the root is the minimum node in its connected component.
    roots = nodes.select("node", "segment_id", "episode_start").toDF(
        "component", "root_segment", "root_start"
    )
    return (
        with_connected_component(nodes, parents.select("cause", "node").toDF("a", "b"))
        .join(parents, "node", "left")
        .join(roots, "component")
        .select(
            *jams.columns, "cause_segment", "cause_start", "root_segment", "root_start"
        )
    )


def rank_bottlenecks(traced_jams: DataFrame, segments: DataFrame) -> DataFrame:
    """Rank the segments whose jams propagate by the total delay they cause on other segments."""
    is_spillover = col("segment_id") != col("root_segment")
    aggregates = {
        "jams_started": count_if(col("cause_segment").isNull()),
        "jams_caused": count_if(is_spillover),
        "roads_affected": count_distinct(when(is_spillover, col("segment_id"))),
        "own_delay_seconds": F.sum(
            when(~is_spillover, col("delay_seconds")).otherwise(0.0)
        ),
        "caused_delay_seconds": F.sum(
            when(is_spillover, col("delay_seconds")).otherwise(0.0)
        ),
    }
    bottlenecks = materialise(
        traced_jams.groupBy("root_segment")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(col("jams_caused") > 0)
        .withColumnRenamed("root_segment", "segment_id")
        .join(
            segments.select("segment_id", "segment_name", "district", "ord"),
            "segment_id",
        )
        .withColumn(SLICE_COLUMN, -value_bin("caused_delay_seconds"))
    )
    ranked = with_row_index(
        bottlenecks, [], [desc("caused_delay_seconds"), "ord"], "position"
    )
    return ranked.select(
        (col("position") + 1).alias("place"),
        "segment_id",
        "segment_name",
        "district",
        *aggregates,
    )
