"""Match whole trips to roads by minimising total distance plus a penalty for each road switch.

This is a shortest-path (Viterbi) search over each trip's candidates. Trip length is unbounded, so trips
are processed in blocks rather than collected in one task. Any span of a trip is summarised by its options:
the minimum ``cost`` for each pair of ``entry`` and ``exit`` roads. A point is a span whose options are its
candidate roads. Blocks of spans are reduced to longer spans until one remains per trip, and its
lowest-cost option is then backtracked through the same blocks. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from roadpulse.functions.geo import arc_length_sql, distance_km, haversine_sql
from roadpulse.operators import grid
from roadpulse.operators.evaluation import with_column_no_pushdown
from roadpulse.operators.matching import deduplicate_road_locations
from roadpulse.operators.tracks import TRIP_KEY, with_trip_position
from roadpulse.rules import DEFAULT_RULES
from roadpulse.session import (
    materialise,
    materialise_and_measure,
    register_pickle_by_value,
    use_small_partitions,
)

register_pickle_by_value(__name__)

SWITCH_COST_KM = 0.2
BLOCK_SIZE = 512
_CANDIDATE_FIELDS = ("position", "entry", "exit", "cost")


def match_trips(
    points: DataFrame,
    segments: DataFrame,
    radius_km: float = DEFAULT_RULES.radius_km,
    switch_cost: float = SWITCH_COST_KM,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the matched ``segment_id`` and ``trip_cost`` for each track point with a road within the radius."""
    block_id = floor(col("position") / block_size)
    indexed = with_trip_position(points.drop("speed")).withColumn(
        "is_long", col("trip_points") > block_size
    )
    # Switching to the nearest candidate and back costs two switches, so no road beyond that margin can be optimal.
    candidates = _with_candidates(
        indexed.drop("trip_points"), segments, radius_km, 2 * switch_cost
    )
    cost = distance_km("latitude", "longitude", "lat", "lon")
    # Consecutive points share roads, which compress well. Distances do not, so recompute them after the shuffle.
    options = (
        candidates.withColumn("block", block_id)
        .repartition(*TRIP_KEY, "block")
        .select("*", inline("roads"))
        .withColumns({"entry": col("ord"), "exit": col("ord"), "cost": cost})
        .select(
            *TRIP_KEY,
            "block",
            "is_long",
            struct(*_CANDIDATE_FIELDS, "event_time", "segment_id").alias("option"),
        )
    )
    blocks, max_block_id = _group_into_blocks(options)
    # Most trips fit in one block and are solved without another shuffle.
    short_trips = blocks.filter(~col("is_long"))
    blocks = blocks.filter("is_long")

    levels = []
    while max_block_id:
        levels.append(blocks)
        options = _reduce_blocks(blocks, switch_cost).select(
            *TRIP_KEY,
            block_id.alias("block"),
            struct(*_CANDIDATE_FIELDS).alias("option"),
        )
        blocks, max_block_id = _group_into_blocks(options)

    unconstrained_cols = dict.fromkeys(
        ("entry", "exit", "trip_cost"), lit(None).cast("long")
    )
    best_paths = _backtrack_blocks(blocks.withColumns(unconstrained_cols), switch_cost)
    for blocks in reversed(levels):
        best_paths = _backtrack_blocks(
            blocks.join(
                best_paths.withColumnRenamed("position", "block"), [*TRIP_KEY, "block"]
            ),
            switch_cost,
        )
    best_paths = best_paths.unionByName(
        _backtrack_blocks(short_trips.withColumns(unconstrained_cols), switch_cost)
    )
    return best_paths.select(*TRIP_KEY, "event_time", "segment_id", "trip_cost")


def _group_into_blocks(options: DataFrame) -> tuple[DataFrame, int | None]:
    """Return a DataFrame of each block's sorted ``options``, and the maximum block id."""
    keys = options.drop("option").columns
    blocks = options.groupBy(keys).agg(
        sort_array(collect_list("option")).alias("options")
    )
    with use_small_partitions(options.sparkSession):
        return materialise_and_measure(blocks, F.max("block"))


def _with_candidates(
    points: DataFrame, segments: DataFrame, radius_km: float, margin_km: float
) -> DataFrame:
    """Add the candidate ``roads`` within the radius and within ``margin_km`` of the nearest; drop points with none."""
    road_locations = deduplicate_road_locations(
        segments.select("ord", "segment_id", "lat", "lon")
    )
    grouped_cells = grid.explode_to_nearby_cells(
        road_locations, radius_km, radius_km
    ).groupBy(*grid.CELL_COLUMNS)
    roads_by_cell = materialise(
        grouped_cells.agg(
            sort_array(collect_list(struct(*road_locations.columns))).alias("in_cell")
        )
    )
    distance_sql = arc_length_sql(
        haversine_sql("latitude", "longitude", "road.lat", "road.lon")
    )
    joined = grid.with_grid_cell(points, radius_km).join(
        roads_by_cell, [*grid.CELL_COLUMNS]
    )
    joined = with_column_no_pushdown(
        joined, "kms", expr(f"transform(in_cell, road -> {distance_sql})")
    )
    joined = with_column_no_pushdown(joined, "nearest", array_min("kms"))
    distances = col("kms")
    min_distance = col("nearest")
    roads = F.filter(
        "in_cell",
        lambda _, index: (distances[index] < radius_km)
        & (distances[index] <= min_distance + margin_km),
    )
    return with_column_no_pushdown(
        joined.filter(min_distance < radius_km), "roads", roads
    ).select(*points.columns, "roads")


def _reduce_blocks(blocks: DataFrame, switch_cost: float) -> DataFrame:
    """Reduce each block to its minimum cost per entry and exit road, using the block id as the new ``position``."""

    @arrow_udf("array<struct<exit: bigint, cost: double>>")
    def compute_exit_costs(options: pa.Array, entry_roads: pa.Array) -> pa.Array:
        trellis = _ViterbiTrellis(options, entry_roads, switch_cost)
        reachable_ends = trellis.ends[np.isfinite(trellis.total[trellis.ends])]
        exit_costs = pa.StructArray.from_arrays(
            [trellis.exit[reachable_ends], trellis.total[reachable_ends]],
            ["exit", "cost"],
        )
        return _build_list_array(
            trellis.block[reachable_ends], exit_costs, len(options)
        )

    first_roads = expr(
        "array_distinct(filter(options, option -> option.position = options[0].position).entry)"
    )
    block_entries = blocks.withColumn("entry", explode(first_roads))
    return block_entries.select(
        *TRIP_KEY,
        col("block").alias("position"),
        "entry",
        inline(compute_exit_costs("options", "entry")),
    )


def _backtrack_blocks(blocks: DataFrame, switch_cost: float) -> DataFrame:
    """Return the options on each block's lowest-cost path from ``entry`` to ``exit``; null means unconstrained."""

    @arrow_udf("cost double, indexes array<int>")
    def find_best_path(
        options: pa.Array, entry_roads: pa.Array, exit_roads: pa.Array
    ) -> pa.Array:
        trellis = _ViterbiTrellis(options, entry_roads, switch_cost)
        best_ends = np.empty(len(options), np.int64)
        trellis.keep_cheapest(
            trellis.ends[
                _matches_required_road(
                    exit_roads, trellis.block[trellis.ends], trellis.exit[trellis.ends]
                )
            ],
            trellis.block,
            best_ends,
        )
        path = trellis.trail(best_ends)
        local_indexes = (
            path - np.searchsorted(trellis.block, trellis.block[path])
        ).astype(np.int32)
        field_arrays = [
            trellis.total[best_ends],
            _build_list_array(trellis.block[path], local_indexes, len(options)),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["cost", "indexes"])

    return blocks.withColumn("way", find_best_path("options", "entry", "exit")).select(
        *TRIP_KEY,
        coalesce("trip_cost", "way.cost").alias("trip_cost"),
        inline(transform("way.indexes", lambda index: col("options")[index])),
    )


class _ViterbiTrellis:
    """Viterbi forward pass over a batch of blocks; ``total`` is the minimum cost of a path ending at each option.

    Each step is vectorised across all blocks. ``ends`` holds each block's lowest-cost final option per exit road.
    The index one past the last option is a sentinel for "no option" and has an infinite total.
    """

    def __init__(
        self, options: pa.Array, entry_roads: pa.Array, switch_cost: float
    ) -> None:
        position, entry, self.exit, cost = (
            options.flatten().field(name).to_numpy() for name in _CANDIDATE_FIELDS
        )
        lengths = options.value_lengths().to_numpy()
        self.block = np.repeat(np.arange(len(options)), lengths)
        sentinel = len(cost)
        span_id = np.cumsum(
            (np.diff(self.block, prepend=0) != 0)
            | (np.diff(position, prepend=position[0]) != 0)
        )
        steps = span_id - span_id[lengths.cumsum() - lengths][self.block]

        # A state is a (span, exit road) pair. An option avoids a switch by following the state that exits on its entry road.
        roads, (entry_index, exit_index) = np.unique(
            [entry, self.exit], return_inverse=True
        )
        states, state_index = np.unique(
            span_id * len(roads) + exit_index, return_inverse=True
        )
        previous_state = (span_id - 1) * len(roads) + entry_index
        previous_state_index = np.searchsorted(states, previous_state)
        same_road_state = np.where(
            states[previous_state_index] == previous_state,
            previous_state_index,
            len(states),
        )

        self.total = np.full(sentinel + 1, np.inf)
        self._previous = np.full(sentinel, sentinel)
        best_by_state = np.full(len(states) + 1, sentinel)
        best_by_span = np.full(span_id[-1] + 1, sentinel)
        for step, indexes in enumerate(
            np.split(np.argsort(steps, kind="stable"), np.bincount(steps).cumsum()[:-1])
        ):
            if step:
                stay_from = best_by_state[same_road_state[indexes]]
                switch_from = best_by_span[span_id[indexes] - 1]
                should_stay = (
                    self.total[stay_from] <= self.total[switch_from] + switch_cost
                )
                self._previous[indexes] = np.where(should_stay, stay_from, switch_from)
                self.total[indexes] = (
                    self.total[self._previous[indexes]]
                    + ~should_stay * switch_cost
                    + cost[indexes]
                )
            else:
                self.total[indexes] = np.where(
                    _matches_required_road(
                        entry_roads, self.block[indexes], entry[indexes]
                    ),
                    cost[indexes],
                    np.inf,
                )
            self.keep_cheapest(indexes, state_index, best_by_state)
            self.keep_cheapest(indexes, span_id, best_by_span)
        self.ends = best_by_state[:-1][
            np.isin(states // len(roads), span_id[lengths.cumsum() - 1])
        ]

    def keep_cheapest(
        self, indexes: np.ndarray, group_ids: np.ndarray, best_by_group: np.ndarray
    ) -> None:
        """Write each group's lowest-cost option among ``indexes`` to ``best_by_group``; ties go to the first."""
        by_cost_desc = indexes[np.argsort(self.total[indexes], kind="stable")[::-1]]
        best_by_group[group_ids[by_cost_desc]] = by_cost_desc

    def trail(self, indexes: np.ndarray) -> np.ndarray:
        """Backtrack from the given final options and return the indexes of all options on their paths, in order."""
        on_path = np.zeros(len(self._previous), bool)
        while len(indexes := indexes[indexes < len(on_path)]):
            on_path[indexes] = True
            indexes = self._previous[indexes]
        return np.flatnonzero(on_path)


def _matches_required_road(
    required: pa.Array, block: np.ndarray, road: np.ndarray
) -> np.ndarray:
    return np.asarray(required.is_null())[block] | (
        required.fill_null(0).to_numpy()[block] == road
    )


def _build_list_array(
    parent_indexes: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indexes, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )
