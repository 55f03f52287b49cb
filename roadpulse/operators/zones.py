"""Cluster the road network into zones with mostly internal traffic, using community detection."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadpulse.session import materialise, materialise_and_measure, release_materialised

_PASSES_PER_RELABEL = 6


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` of the edges (``a``, ``b``, ``weight``) a ``community`` by greedy modularity maximisation.

    In each pass every community selects the neighbour with the highest modularity gain, and on average at least a
    quarter of them merge. The graph is then contracted, so passes are few and get cheaper; iteration stops when no
    merge increases modularity. Communities are always connected.
    """
    graph, total_weight = materialise_and_measure(
        _sum_edge_weights(
            edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
        ),
        F.sum("weight"),
    )
    members = graph.select(
        col("a").alias("node"), col("a").alias("community")
    ).distinct()
    pending_release = []
    for pass_number in count(1):
        choices, choice_count = materialise_and_measure(
            _select_best_merges(graph, resolution / (total_weight or 1)), F.count("*")
        )
        if not choice_count:
            return members
        merges = materialise(_mergers(choices, pass_number))
        pending_release += [graph, choices, merges]
        graph = materialise(
            _sum_edge_weights(
                _relabel_communities(
                    _relabel_communities(graph, "a", merges), "b", merges
                )
            )
        )
        members = _relabel_communities(members, "community", merges)
        if pass_number % _PASSES_PER_RELABEL == 0:
            members = materialise(members)
            release_materialised(*pending_release)
            pending_release = [members]


def _select_best_merges(graph: DataFrame, null_model_scale: float) -> DataFrame:
    volumes = graph.groupBy("a").agg(F.sum("weight").cast("double").alias("volume"))
    return (
        graph.filter(col("a") != col("b"))
        .join(volumes.toDF("a", "a_volume"), "a")
        .join(volumes.toDF("b", "b_volume"), "b")
        .withColumn(
            "gain",
            col("weight") - null_model_scale * (col("a_volume") * col("b_volume")),
        )
        .filter(col("gain") > 0)
        .groupBy("a")
        .agg(max_by("b", struct("gain", "b")).alias("choice"))
    )


def _mergers(choices: DataFrame, pass_number: int) -> DataFrame:
    """Map each merging ``old`` community to its ``new`` one. A merge target never merges into another in the same pass.

    Two communities that choose each other merge under the smaller id, along with all that chose either. The rest use
    a hash-based coin flip to break symmetry: a non-target merges into its choice if that is a target, so a long chain
    of choices contracts along its whole length.
    """

    def is_target(column: str) -> Column:
        return xxhash64(column, lit(pass_number)) < 0

    mutual_pair_id = when(
        col("third") == col("choice"), least("choice", "second")
    ).alias("pair")
    chains = choices.join(choices.toDF("choice", "second"), "choice").join(
        choices.toDF("second", "third"), "second"
    )
    candidates = chains.select("a", "choice", mutual_pair_id)
    hash_target = when(
        col("pair_of_choice").isNull() & ~is_target("a") & is_target("choice"),
        col("choice"),
    )
    joined = candidates.join(
        candidates.select("a", "pair").toDF("choice", "pair_of_choice"), "choice"
    )
    return joined.select(
        col("a").alias("old"), coalesce("pair", hash_target).alias("new")
    ).dropna()


def _sum_edge_weights(graph: DataFrame) -> DataFrame:
    return graph.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def assign_traffic_zones(
    links: DataFrame, segments: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign a zone to every row of ``segments``, given links with their ``moves`` and ``jumps`` counts.

    A zone takes the id of its first segment by ``ord``; a segment without moves forms its own zone. A higher
    resolution gives smaller zones. ``zone_moves`` counts the moves that start in the zone, and
    ``internal_share`` is the fraction of them that also end there. ``zone_jumps`` counts the jumps that start
    in the zone; jumps do not affect the clustering.
    """
    links = materialise(
        links.select("from_segment", "to_segment", "moves", "jumps").toDF(
            "a", "b", "weight", "jumps"
        )
    )
    communities = detect_communities(
        links.filter(col("weight") > 0), resolution
    ).withColumnRenamed("node", "segment_id")
    joined = segments.select("segment_id", "district", "ord").join(
        communities, "segment_id", "left"
    )
    members = materialise(
        joined.withColumn("community", coalesce("community", "segment_id"))
    )
    labels = members.select("segment_id", "community")
    internal_weight = when(col("community") == col("reached"), col("weight")).otherwise(
        0
    )
    traffic_stats = (
        links.join(labels.toDF("a", "community"), "a")
        .join(labels.toDF("b", "reached"), "b")
        .groupBy("community")
        .agg(
            F.sum("weight").alias("zone_moves"),
            try_divide(F.sum(internal_weight), F.sum("weight")).alias("internal_share"),
            F.sum("jumps").alias("zone_jumps"),
        )
    )
    zones = members.groupBy("community").agg(
        min_by("segment_id", "ord").alias("zone_id"),
        F.count("*").alias("zone_segments"),
    )
    zones = zones.join(traffic_stats, "community", "left").fillna(
        {"zone_moves": 0, "zone_jumps": 0}
    )
    return members.join(zones, "community").select(
        "segment_id",
        "district",
        "zone_id",
        "zone_segments",
        "zone_moves",
        "internal_share",
        "zone_jumps",
    )
