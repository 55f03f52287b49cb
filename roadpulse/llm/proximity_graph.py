"""Approximate nearest neighbour search over sharded, robust-pruned directed graphs.

Each shard builds a Vamana graph (Subramanya et al., NeurIPS 2019). A greedy search finds candidate neighbours for each
new point, and a candidate is pruned if a selected neighbour is closer to it by a given factor, which keeps edges
diverse in direction and length. Queries run a beam search in every shard. Shards are random and bounded in size, so
recall does not degrade as the table grows. Within a task, searches are batched and vectorised with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, exists

from roadpulse.llm import vectors
from roadpulse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_lengths,
    run_start_mask,
    concat_ranges,
)
from roadpulse.llm.tasks import group_into_balanced_tasks
from roadpulse.session import materialise

ROWS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 8192

_INDEX_SCHEMA = "shard long, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>, entry boolean"
_SEARCH_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters: maximum out-degree (``degree``), beam width (``beam``) and pruning relaxation (``alpha``)."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def filter_indexable_vectors(df: DataFrame) -> DataFrame:
    return vectors.deduplicate_by_id(
        vectors.filter_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))
    )


def build_index(
    df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Index every valid row into a table of graph nodes, which can be stored and searched later.

    Rows are skipped if the id or the vector is null, the vector is zero, or a component is null or not finite.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Identical vectors in
    a shard share one node.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        embeddings = vectors.to_padded_matrix(shard["embedding"])
        points, node_ids, counts = np.unique(
            embeddings, axis=0, return_inverse=True, return_counts=True
        )
        graph = Graph.build(points, settings)
        edge_mask = graph.edges < len(points)
        columns = {
            "shard": shard["shard"][: len(points)],
            "node": np.arange(len(points), dtype=np.int32),
            "vec_ids": list_array(
                lengths_to_offsets(counts),
                shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
            ),
            "embedding": list_array(
                np.arange(len(points) + 1) * points.shape[1], points.ravel()
            ),
            "neighbours": list_array(
                lengths_to_offsets(edge_mask.sum(axis=1)),
                graph.edges[edge_mask].astype(np.int32),
            ),
            "entry": np.isin(np.arange(len(points)), graph.entries),
        }
        return pa.table(columns)

    valid_df = filter_indexable_vectors(df)
    num_shards = vectors.partition_count(valid_df, rows_per_shard)
    sharded = group_into_balanced_tasks(
        valid_df.withColumn("shard", vectors.hash_partition_id(num_shards)),
        "shard",
        num_shards,
    )
    return materialise(sharded.applyInArrow(build_shard, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 64,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance, computed in double precision on the original vectors. Ties are broken by
    the smaller id, and a query never matches its own id. If there are fewer than k candidates, all are returned.
    Queries are filtered and deduplicated in the same way as indexed rows.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = vectors.to_padded_matrix(
            shard["embedding"], list_lengths(query_block["query"]).max()
        )
        query_vectors = vectors.to_padded_matrix(query_block["query"], points.shape[1])
        query_ids = query_block["query_id"].to_numpy()
        graph = Graph.stored(
            points, shard["neighbours"].combine_chunks(), np.flatnonzero(shard["entry"])
        )
        ids_by_node = shard["vec_ids"].combine_chunks()
        vec_ids = ids_by_node.flatten().to_numpy()
        id_offsets = lengths_to_offsets(list_lengths(ids_by_node))
        # Duplicate vectors tie on distance, so only the first k, excluding the query itself, can reach the top k.
        id_counts = np.minimum(list_lengths(ids_by_node), k + 1)
        results = []
        for query_id, query, nodes in zip(
            query_ids,
            query_vectors,
            graph.search(query_vectors, max(beam_width, k + 1)),
        ):
            nodes = nodes[nodes < len(points)]
            distances = np.repeat(
                np.sqrt(np.square(points[nodes] - query).cumsum(axis=1)[:, -1]),
                id_counts[nodes],
            )
            candidate_ids = vec_ids[concat_ranges(id_offsets[nodes], id_counts[nodes])]
            order = np.lexsort([candidate_ids, distances])
            order = order[candidate_ids[order] != query_id][:k]
            results.append(
                (np.full(len(order), query_id), candidate_ids[order], distances[order])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    candidates = vectors.search_shards(
        index,
        num_shards,
        filter_indexable_vectors(queries),
        queries_per_block,
        search_shard,
        "double",
    )
    return vectors.merge_top_k(candidates, k, asc("score"))


class Graph:
    """Proximity graph for one shard. Node n, one past the last, is a sentinel that pads ``edges`` and results."""

    def __init__(self, points: np.ndarray, edge_capacity: int) -> None:
        self._none = len(points)
        self._centre = np.median(points, axis=0)
        self._unit = np.median(np.abs(points - self._centre).max(axis=1)) or 1.0
        self._points = self._scaled(np.vstack([points, self._centre]))
        self.edges = np.full((len(points), edge_capacity), self._none)
        self.entries = np.zeros(1, np.int64)

    @classmethod
    def stored(
        cls, points: np.ndarray, neighbours: pa.ListArray, entry_points: np.ndarray
    ) -> Graph:
        degrees = list_lengths(neighbours)
        graph = cls(points, degrees.max(initial=1))
        graph.edges[np.arange(graph.edges.shape[1]) < degrees[:, None]] = (
            neighbours.flatten().to_numpy()
        )
        graph.entries = entry_points
        return graph

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> Graph:
        """Insert the points in a seeded random order, in batches that are small relative to the current graph."""
        # Reserve extra capacity for reverse edges to avoid pruning a node on every insertion.
        graph = cls(points, settings.degree * 3 // 2 + 1)
        order = np.random.default_rng(0).permutation(len(points))
        num_inserted = 1
        while num_inserted < len(points):
            graph.entries, batch = (
                order[: min(num_inserted, _NUM_ENTRY_POINTS)],
                order[
                    num_inserted : num_inserted
                    + min(1 + num_inserted // 2, _SEARCH_BATCH_SIZE)
                ],
            )
            graph._prune(
                batch, graph._beam_search(graph._points[batch], settings.beam), settings
            )
            graph._link_back(batch, settings)
            num_inserted += len(batch)
        overfull_nodes = np.flatnonzero(graph.edges[:, settings.degree] < len(points))
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], settings)
        graph._enter_unreached()
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the nodes in each query's final beam."""
        batches = np.split(
            self._scaled(queries),
            range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE),
        )
        return np.concatenate(
            [self._beam_search(batch, beam_width) for batch in batches]
        )

    def _scaled(self, points: np.ndarray) -> np.ndarray:
        """Centre points on the shard median, then scale and clip them so that float32 traversal does not overflow."""
        return np.clip((points - self._centre) / self._unit, -1e15, 1e15).astype(
            np.float32
        )

    def _beam_search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Expand the nearest unexpanded node until every node in the beam has been expanded.

        Each beam entry packs the bits of a squared distance, a node id and an expanded flag into one integer.
        """
        empty_entry = (
            np.int64(np.float32(np.inf).view(np.int32)) << 32 | self._none << 1 | 1
        )
        beams = np.full((len(queries), beam_width), empty_entry)
        visited = np.zeros((len(queries), self._none + 1), bool)
        visited[:, self._none] = True
        active = np.arange(len(queries))
        frontier = np.tile(self.entries, (len(queries), 1))
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], frontier])
            query, node = active[row], frontier[row, column]
            visited[query, node] = True
            delta = self._points.take(node, axis=0) - queries.take(query, axis=0)
            candidates = np.full(frontier.shape, empty_entry)
            candidates[row, column] = (
                np.vecdot(delta, delta).view(np.int32).astype(np.int64) << 32
                | node << 1
            )
            beams[active] = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam_width
            ]
            unexpanded = beams[active] & 1 == 0
            active = active[unexpanded.any(axis=1)]
            beam_idx = unexpanded.argmax(axis=1)[unexpanded.any(axis=1)]
            beams[active, beam_idx] |= 1
            frontier = self.edges[(beams[active, beam_idx] & 0xFFFFFFFF) >> 1]
        return (beams & 0xFFFFFFFF) >> 1

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's edges with its pruned candidates, processing the nodes in batches."""
        batch_size = max(1, (1 << 20) // candidates.shape[1] ** 2)
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            self.edges[nodes[batch]] = self._none
            self.edges[nodes[batch], : settings.degree] = self._diverse(
                nodes[batch], candidates[batch], settings
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Greedily select the nearest candidates that are not occluded by an already selected neighbour.

        A strict pass runs before the alpha-relaxed pass so that a tight cluster cannot use up all its members' edges.
        """
        candidates = np.sort(candidates, axis=1)[
            :, : (candidates < self._none).sum(axis=1).max()
        ]
        deltas = self._points[candidates] - self._points[nodes, None]
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        sq_dists = np.vecdot(deltas, deltas)
        pending_dists = np.where(candidates < self._none, sq_dists, np.inf)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        selected = np.full((len(nodes), settings.degree), self._none)
        degrees = np.zeros(len(nodes), np.int64)
        for alpha in (1.0, settings.alpha):
            while True:
                eligible_dists = np.where(
                    alpha**2 * dist_to_selected > pending_dists, pending_dists, np.inf
                )
                rows = np.flatnonzero(
                    (eligible_dists.min(axis=1) < np.inf) & (degrees < settings.degree)
                )
                if not len(rows):
                    break
                nearest = eligible_dists.argmin(axis=1)[rows]
                selected[rows, degrees[rows]], pending_dists[rows, nearest] = (
                    candidates[rows, nearest],
                    np.inf,
                )
                degrees[rows] += 1
                dist_to_nearest = (
                    sq_dists[rows]
                    + sq_dists[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
        return selected

    def _link_back(self, new_nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges to the new nodes, and prune any neighbours that exceed their edge capacity."""
        row, column = np.nonzero(self.edges[new_nodes] < self._none)
        order = np.argsort(targets := self.edges[new_nodes[row], column], kind="stable")
        sources = new_nodes[row[order]]
        targets = targets[order]
        run_starts = np.flatnonzero(run_start_mask(targets))
        nodes = targets[run_starts]
        reverse_counts = np.diff(run_starts, append=len(targets))
        edge_capacity = self.edges.shape[1]
        degrees = (self.edges[nodes] < self._none).sum(axis=1)
        candidates = np.hstack(
            [self.edges[nodes], np.full((len(nodes), reverse_counts.max()), self._none)]
        )
        candidates[
            np.repeat(np.arange(len(nodes)), reverse_counts),
            concat_ranges(degrees, reverse_counts),
        ] = sources
        self.edges[nodes] = candidates[:, :edge_capacity]
        over_capacity = degrees + reverse_counts > edge_capacity
        self._prune(nodes[over_capacity], candidates[over_capacity], settings)

    def _enter_unreached(self) -> None:
        """Add entry points until every node is reachable, since pruning can disconnect the graph."""
        visited = np.zeros(self._none + 1, bool)
        visited[self._none] = True
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~visited[frontier]]
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)
