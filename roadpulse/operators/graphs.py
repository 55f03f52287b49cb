"""Iterative graph algorithms. Each pass is materialised, so losing an executor recomputes at most one pass."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadpulse.functions.numbers import weighted_mean
from roadpulse.session import (
    materialise,
    materialise_and_measure,
    release_materialised,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 1_000_000
ORIGINS_PER_BLOCK = 1024
_ROUTES_AT_ONCE = 1_000_000
_RANK_STEPS_PER_PASS = 10
_HOPS_PER_PASS = 5
_COST_PACKING_FACTOR = 1 << 31


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node in its connected ``component``.

    Edges between ``a`` and ``b`` are undirected; nodes are equal-length arrays of longs. Each task
    contracts bounded blocks of edges locally. If a node gets different labels in different blocks,
    those label pairs become the next pass's edges. Blocks are range-partitioned by node, so few
    passes are needed when adjacent nodes sort close together, as with temporal or spatial keys.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_block):
                block.append(batch.slice(start, edges_per_block))
                if sum(map(len, block)) >= edges_per_block:
                    yield _label_block(pa.concat_batches(block))
                    block = []
        if block:
            yield _label_block(pa.concat_batches(block))

    pass_labels = []
    edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    while True:
        edges, edge_count = materialise_and_measure(edges, F.count("*"))
        num_partitions = -(-edge_count // edges_per_block)
        blocks = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        contracted = blocks.sortWithinPartitions("a", "b").mapInArrow(
            contract_partition, "node array<long>, label array<long>"
        )
        labels = materialise(contracted)
        release_materialised(edges)
        if num_partitions <= 1:
            return reduce(
                _relabel, reversed(pass_labels), labels.toDF("node", "component")
            )
        pass_labels.append(
            labels.groupBy("node").agg(F.min("label").alias("component"))
        )
        conflicts = labels.join(pass_labels[-1], "node").filter(
            col("label") != col("component")
        )
        edges = conflicts.select(
            col("component").alias("a"), col("label").alias("b")
        ).distinct()


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    merged = earlier.join(later.toDF("component", "merged"), "component", "left")
    return merged.select("node", coalesce("merged", "component").alias("component"))


def _label_block(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the smallest node it is connected to within this block of edges."""
    endpoints = np.concatenate(
        [column.flatten().to_numpy() for column in edges.columns]
    ).reshape(2 * len(edges), -1)
    nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    offsets = np.arange(0, nodes.size + 1, nodes.shape[1], dtype=np.int32)
    columns = [
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (nodes, nodes[root])
    ]
    return pa.record_batch(columns, ["node", "label"])


def cheapest_routes(
    links: DataFrame, max_cost: int, origins_per_block: int = ORIGINS_PER_BLOCK
) -> DataFrame:
    """Return the minimum ``cost`` and its fewest ``hops`` per ``origin`` and ``destination``, up to ``max_cost``.

    Links go from ``source`` to ``target`` with a non-negative integer ``cost``. Origins are hashed into bounded blocks.
    Joins find the subgraph each block can reach within ``max_cost``, and one task searches it from each of the block's
    origins, so the result pairs are never shuffled. If links include the ``area`` of their source, each block holds
    origins from a single area, whose reachable subgraphs mostly overlap. Block assignment does not affect the results.
    """
    # Pack cost and hops into one number, ``length``, so a plain minimum selects the best route.
    limit = (max_cost + 1) * _COST_PACKING_FACTOR
    packed_cost = (col("cost").cast("long") * _COST_PACKING_FACTOR + 1).alias("toll")
    area = (xxhash64("area") if "area" in links.columns else lit(0)).alias("area")
    eligible_links = links.filter(
        (col("cost") <= max_cost) & (col("source") != col("target"))
    )
    links = materialise(
        eligible_links.select(col("source").alias("node"), "target", packed_cost, area)
    )

    origins = links.groupBy("node").agg(F.min("area").alias("area"))
    areas = origins.groupBy("area").agg(
        ceil(F.count("*") / origins_per_block).alias("blocks")
    )
    block = xxhash64("area", pmod(xxhash64("node"), "blocks")).alias("block")
    start_nodes = materialise(
        origins.join(areas, "area").select(
            block, "node", lit(0).cast("long").alias("length")
        )
    )
    links = links.drop("area")
    reachable_links = (
        _find_reachable_nodes(start_nodes, links, limit)
        .join(links, "node")
        .filter(col("length") + col("toll") < limit)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_block(pa.concat_batches(list(batches)), limit)

    node_type = links.schema["node"].dataType.simpleString()
    return (
        reachable_links.select(
            "block", "node", "target", "toll", (col("length") == 0).alias("from_origin")
        )
        # A few links can produce many routes, so prevent AQE from coalescing small partitions.
        .repartition(
            int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
        )
        .groupBy("block")
        .applyInArrow(
            search,
            f"origin {node_type}, destination {node_type}, cost bigint, hops int",
        )
    )


def _search_block(links: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Yield shortest paths from a block's origins, in batches. Each hop extends only the routes that just improved."""
    endpoints = pa.concat_arrays([links["node"], links["target"]]).dictionary_encode()
    nodes, (source, target) = (
        endpoints.dictionary,
        endpoints.indices.to_numpy().reshape(2, -1),
    )
    origins = np.unique(source[np.asarray(links["from_origin"])])
    source_order = np.argsort(source)
    degree = np.bincount(source, minlength=len(nodes))
    target = target[source_order]
    packed_cost = links["toll"].to_numpy()[source_order]
    end_offsets = degree.cumsum()
    batch_size = max(1, _ROUTES_AT_ONCE // len(links))
    for origin_batch in np.split(origins, range(batch_size, len(origins), batch_size)):
        min_length = np.full(len(origin_batch) * len(nodes), limit, np.int64)
        frontier = np.arange(len(origin_batch)) * len(nodes) + origin_batch
        min_length[frontier] = 0
        while len(frontier):
            current = frontier % len(nodes)
            route = np.repeat(frontier, degree[current])
            link = np.arange(len(route)) + np.repeat(
                end_offsets[current] - degree[current].cumsum(), degree[current]
            )
            extended = route - route % len(nodes) + target[link]
            length = min_length[route] + packed_cost[link]
            is_shorter = length < min_length[extended]
            np.minimum.at(min_length, extended[is_shorter], length[is_shorter])
            frontier = np.unique(extended[is_shorter])
        reached = np.flatnonzero((min_length > 0) & (min_length < limit))
        (origin, destination), (cost, hops) = np.divmod(reached, len(nodes)), np.divmod(
            min_length[reached], _COST_PACKING_FACTOR
        )
        columns = [
            nodes.take(origin_batch[origin]),
            nodes.take(destination),
            cost,
            hops.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["origin", "destination", "cost", "hops"])


def _find_reachable_nodes(
    start_nodes: DataFrame, links: DataFrame, limit: int
) -> DataFrame:
    """Return each ``node`` a ``block`` reaches below the limit, with the minimum ``length`` from its start nodes.

    Each hop extends only the frontier: routes from the previous hop that improve on those from earlier passes.
    Known routes are aggregated once per pass, and blocks with an empty frontier leave the working set, so later
    passes do not shuffle their routes.
    """
    length, keys = col("length"), ["block", "node"]

    def keep_shortest(routes: DataFrame) -> DataFrame:
        return routes.groupBy(keys).agg(F.min(length).alias("length"))

    known = frontier = start_nodes
    completed = []
    for hops in count(_HOPS_PER_PASS, _HOPS_PER_PASS):
        discovered = [known]
        for _ in range(_HOPS_PER_PASS):
            extended = frontier.join(links, "node").select(
                "block", "target", length + col("toll")
            )
            candidates = keep_shortest(
                extended.toDF(*keys, "length").filter(length < limit)
            )
            frontier = candidates.join(known.toDF(*keys, "known"), keys, "left").filter(
                "known IS NULL OR length < known"
            )
            discovered.append(frontier := frontier.drop("known"))
        is_frontier = length % _COST_PACKING_FACTOR == hops
        routes, frontier_size = materialise_and_measure(
            keep_shortest(reduce(DataFrame.union, discovered)), count_if(is_frontier)
        )
        if not frontier_size:
            return reduce(DataFrame.union, completed, routes)
        frontier = routes.filter(is_frontier)
        active_blocks = frontier.select("block").distinct()
        completed.append(routes.join(active_blocks, "block", "anti"))
        known = routes.join(active_blocks, "block", "semi")


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute each ``node``'s PageRank as ``rank``, over links from ``source`` to ``target`` weighted by ``share``.

    Ranks are the normalised solution of ``score = 1 + damping * inflow``, which redistributes the rank of
    dangling nodes evenly. Once an iteration changes no score by more than the tolerance, the relative error
    is at most the tolerance for every score, and so about twice that for every rank.
    """
    links = materialise(links.select(col("source").alias("node"), "target", "share"))
    base = nodes.select("node", lit(1.0).alias("score"))

    def update_scores(scores: DataFrame) -> DataFrame:
        inflow = scores.join(links, "node").select(
            "target", damping * col("score") * col("share")
        )
        return base.union(inflow).groupBy("node").agg(F.sum("score").alias("score"))

    # Start from the mean score of a graph without dangling nodes to speed up convergence.
    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score"))
    while True:
        previous_scores = scores
        for _ in range(_RANK_STEPS_PER_PASS - 1):
            scores = update_scores(scores)
        scores, max_delta, total = materialise_and_measure(
            update_scores(scores).join(
                scores.withColumnRenamed("score", "before"), "node"
            ),
            F.max(F.abs(col("score") - col("before"))),
            F.sum("score"),
        )
        release_materialised(previous_scores)
        if not total or max_delta <= tolerance:
            release_materialised(links)
            return scores.select("node", (col("score") / total).alias("rank"))


def propagate_from_seeds(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each reachable ``node`` its BFS depth (``wave``) and the mean ``value`` of its earlier neighbours.

    Links go from ``source`` to ``target`` with a ``weight``. Only the latest wave propagates its values, since
    neighbours of earlier waves have already been visited. After each pass, finalised nodes and the links into
    visited nodes are removed from the working set.
    """
    links = materialise(links.select("source", "target", "weight"))
    visited = seeds.select("node", "value", lit(0).alias("wave"))
    completed = []
    for wave in count(1):
        existing_value = F.max(when(col("wave") < wave, col("value")))
        visited = (
            visited.join(
                links,
                (col("node") == col("source")) & (col("wave") == wave - 1),
                "left",
            )
            .selectExpr(
                "stack(2, node, wave, target, wave + 1) AS (node, wave)",
                "value",
                "weight",
            )
            .filter(col("node").isNotNull())
            .groupBy("node")
            .agg(
                coalesce(existing_value, weighted_mean("value", "weight")).alias(
                    "value"
                ),
                F.min("wave").alias("wave"),
            )
        )
        if wave % _HOPS_PER_PASS == 0:
            visited, frontier_size = materialise_and_measure(
                visited, count_if(col("wave") == wave)
            )
            if not frontier_size:
                release_materialised(links)
                return reduce(DataFrame.union, completed, visited)
            completed.append(visited.filter(col("wave") < wave))
            remaining_links = materialise(
                links.join(
                    visited.select(col("node").alias("target")), "target", "anti"
                )
            )
            release_materialised(links)
            links = remaining_links
            visited = visited.filter(col("wave") == wave)
