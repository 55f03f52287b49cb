"""Match pings to the nearest road segment in batch and streaming DataFrames.

Each grid cell stores the candidate roads that could be nearest to a point in it. A ping joins to its
cell's candidate list and selects the nearest road, so it stays a single row and needs no aggregation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from roadpulse.files import Folder
from roadpulse.functions.geo import arc_length_km, haversine_sql
from roadpulse.functions.status import coalesce_unknown
from roadpulse.operators import grid
from roadpulse.operators.evaluation import with_column_no_pushdown
from roadpulse.operators.ordered import cumulative_frame
from roadpulse.rules import DEFAULT_RULES
from roadpulse.session import materialise, materialise_and_measure

# Roads closer than this have overlapping match radii.
NEIGHBOUR_KM = 2 * DEFAULT_RULES.radius_km

# Split cells with more nearby roads than this, up to MAX_SPLITS times: a 500 m cell can shrink to 50 cm.
CELL_SPLIT_THRESHOLD = 128
SPLIT_FACTOR = 4
MAX_SPLITS = 5

BROADCAST_LIMIT_BYTES = 256 << 20
# A stream-static join collects and broadcasts its static side again for every micro-batch.
STREAM_BROADCAST_LIMIT_BYTES = 10 << 20
_BYTES_PER_CANDIDATE = 96
_INDEX_METADATA_FILE = "index.json"
# Streams get no adaptive skew handling, so shuffle joins salt each cell across up to this many tasks.
_MAX_STREAM_SALTS = 16
# Spark interprets array lambdas, which is several times slower than codegen. Most lists fit this unroll limit.
_UNROLLED_CANDIDATES = 8


def deduplicate_road_locations(roads: DataFrame) -> DataFrame:
    """Deduplicate rows differing only in ``ord`` and ``segment_id``, keeping the lowest ``ord`` since it wins ties."""
    location_columns = roads.drop("ord", "segment_id").columns
    return (
        roads.groupBy(location_columns)
        .agg(F.min(struct("ord", "segment_id")).alias("first"))
        .select("first.*", *location_columns)
    )


@dataclass(frozen=True)
class _GridLayer:
    """Candidate lists for all cells at one grid resolution."""

    edge_km: float
    cells: DataFrame
    size: int
    broadcast: bool
    broadcast_to_streams: bool

    def look_up(self, pings: DataFrame) -> DataFrame:
        """Populate ``candidates`` for pings that fall in one of this layer's cells."""
        pings = grid.with_grid_cell(pings, self.edge_km)
        join_keys = [*grid.CELL_COLUMNS]
        cells = self.cells
        broadcast = self.broadcast_to_streams if pings.isStreaming else self.broadcast
        if pings.isStreaming and not broadcast:
            join_keys.append("salt")
            num_salts = _get_stream_salt_count(pings.sparkSession)
            pings = pings.withColumn("salt", pmod(spark_partition_id(), lit(num_salts)))
            cells = cells.withColumn(
                "salt", explode(sequence(lit(0), lit(num_salts - 1)))
            )
        joined = pings.join(
            F.broadcast(cells) if broadcast else cells.hint("shuffle_hash"),
            join_keys,
            "left",
        )
        return joined.withColumn("candidates", coalesce("candidates", "in_cell")).drop(
            "in_cell", *join_keys
        )


class RoadIndex:
    """Spatial index for finding the nearest road strictly inside the radius, breaking ties by lowest ``ord``.

    Candidate lists are materialised once to the shared folder and never truncated: overfull cells are
    split into another layer of smaller cells. Layers are broadcast while their combined measured size is
    within the limit, and use a shuffle join otherwise. The limit is the session's broadcast threshold
    if one is set, capped at ``STREAM_BROADCAST_LIMIT_BYTES`` for streams.
    """

    def __init__(
        self,
        segments: DataFrame,
        radius_km: float = DEFAULT_RULES.radius_km,
        *,
        crowded_above: int = CELL_SPLIT_THRESHOLD,
        broadcast_limit_bytes: int | None = None,
    ) -> None:
        self._start(segments.sparkSession, radius_km, broadcast_limit_bytes)
        edge_km = radius_km / 2
        # Each road explodes to about 35 rows, so repartition to spread the work beyond the few scan tasks.
        num_partitions = segments.sparkSession.sparkContext.defaultParallelism
        roads = segments.select("ord", "segment_id", "lat", "lon").repartition(
            num_partitions, "ord"
        )
        road_cells = grid.explode_to_nearby_cells(roads, radius_km, edge_km)
        while True:
            candidate_lists = _build_candidate_lists(
                road_cells,
                edge_km,
                crowded_above if len(self.layers) < MAX_SPLITS else None,
            )
            needs_split = col("in_cell").isNull()
            cells, size_bytes, num_to_split = materialise_and_measure(
                candidate_lists, F.sum("bytes"), count_if(needs_split)
            )
            self._add_layer(edge_km, cells.drop("bytes"), size_bytes or 0)
            if not num_to_split:
                break
            edge_km /= SPLIT_FACTOR
            to_split = deduplicate_road_locations(
                road_cells.join(cells.filter(needs_split), [*grid.CELL_COLUMNS], "semi")
            )
            subcells = grid.split_cells(to_split, SPLIT_FACTOR, radius_km, edge_km)
            nearest_to_centre = min_by(
                struct(*grid.AXES), _squared_distance_from_centre(edge_km)
            )
            nearest_per_cell = subcells.groupBy(*grid.CELL_COLUMNS).agg(
                nearest_to_centre.alias("leader")
            )
            road_cells = materialise(
                subcells.join(nearest_per_cell, [*grid.CELL_COLUMNS])
                .filter(_is_viable_candidate(edge_km))
                .drop("leader")
            )

    def save(self, path: str) -> None:
        """Write the index to a new folder so later jobs can reuse it."""
        for layer_id, layer in enumerate(self.layers):
            layer.cells.write.parquet(f"{path}/layer-{layer_id}")
        metadata = {
            "radius_km": self.radius_km,
            "layers": [(layer.edge_km, layer.size) for layer in self.layers],
        }
        Folder(self.layers[0].cells.sparkSession, path).write_text(
            _INDEX_METADATA_FILE, json.dumps(metadata)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, broadcast_limit_bytes: int | None = None
    ) -> RoadIndex:
        metadata = json.loads(Folder(spark, path).read_text(_INDEX_METADATA_FILE))
        index = cls.__new__(cls)
        index._start(spark, metadata["radius_km"], broadcast_limit_bytes)
        for layer_id, (edge_km, size_bytes) in enumerate(metadata["layers"]):
            index._add_layer(
                edge_km, spark.read.parquet(f"{path}/layer-{layer_id}"), size_bytes
            )
        return index

    def _start(
        self, spark: SparkSession, radius_km: float, broadcast_limit_bytes: int | None
    ) -> None:
        self.radius_km = radius_km
        self.layers: list[_GridLayer] = []
        self._room = (
            _get_broadcast_threshold(spark)
            if broadcast_limit_bytes is None
            else broadcast_limit_bytes
        )

    def _add_layer(self, edge_km: float, cells: DataFrame, size_bytes: int) -> None:
        used_bytes = sum(layer.size for layer in self.layers if layer.broadcast)
        can_broadcast = used_bytes + size_bytes <= self._room
        self.layers.append(
            _GridLayer(
                edge_km,
                cells,
                size_bytes,
                can_broadcast,
                can_broadcast
                and used_bytes + size_bytes <= STREAM_BROADCAST_LIMIT_BYTES,
            )
        )

    def match(self, pings: DataFrame) -> DataFrame:
        """Add ``segment_id`` and ``distance_km`` to every ping; unmatched pings get 'unknown' and null."""
        is_matched = col("distance_km") < self.radius_km
        return self._nearest(pings).withColumns(
            {
                "segment_id": coalesce_unknown(when(is_matched, col("segment_id"))),
                "distance_km": when(is_matched, col("distance_km")),
            }
        )

    def matched(self, pings: DataFrame) -> DataFrame:
        """Like ``match``, but drop unmatched pings."""
        return self._nearest(pings).filter(col("distance_km") < self.radius_km)

    def _nearest(self, pings: DataFrame) -> DataFrame:
        df = pings.selectExpr(
            "*", "NULL AS candidates", "cos(radians(latitude)) AS cos_latitude"
        )
        for layer in self.layers:
            df = layer.look_up(df)

        def build_haversine(road: str) -> str:
            cosines = f"cos_latitude * {road}.cos_lat"
            return haversine_sql(
                "latitude", "longitude", f"{road}.lat", f"{road}.lon", cosines
            )

        unrolled = ", ".join(
            build_haversine(f"get(candidates, {i})")
            for i in range(_UNROLLED_CANDIDATES)
        )
        haversines = f"if(size(candidates) <= {_UNROLLED_CANDIDATES}, array({unrolled}), transform(candidates, road -> {build_haversine('road')}))"
        # Candidates are sorted by ``ord``, so taking the first minimum breaks ties.
        nearest = expr(
            "get(candidates, int(array_position(aways, array_min(aways))) - 1).segment_id"
        )
        return with_column_no_pushdown(df, "aways", expr(haversines)).select(
            *pings.columns,
            nearest.alias("segment_id"),
            arc_length_km("array_min(aways)").alias("distance_km"),
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_LIMIT_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_stream_salt_count(spark: SparkSession) -> int:
    """Return a salt count sized for a cell with 25% of all pings. Each salt replicates the layer once per batch."""
    return min(
        _MAX_STREAM_SALTS, max(2, -(-spark.sparkContext.defaultParallelism // 4))
    )


def _squared_distance_from_centre(edge_km: float, point: str = "@") -> Column:
    """Return the squared distance from the cell centre."""
    return expr(grid.sum_over_axes(f"pow({point} - {grid.centre_sql(edge_km)}, 2)"))


def _is_viable_candidate(edge_km: float) -> Column:
    """Check whether any point in the cell is as close to this road as to ``leader``, the road nearest the centre.

    The difference between two squared distances is linear in position, so its minimum is at a cell corner.
    """
    squared_distance_diff = _squared_distance_from_centre(
        edge_km
    ) - _squared_distance_from_centre(edge_km, "leader.@")
    return (
        squared_distance_diff
        <= (expr(grid.sum_over_axes("abs(@ - leader.@)")) + grid.TOLERANCE_KM) * edge_km
    )


def _build_candidate_lists(
    road_cells: DataFrame, edge_km: float, crowded_above: int | None
) -> DataFrame:
    """Collect each cell's candidate roads and their size in ``bytes``; ``in_cell`` is null if it must be split."""
    distance_window = Window.partitionBy(*grid.CELL_COLUMNS).orderBy("from_centre")
    ranked = road_cells.withColumn(
        "from_centre", _squared_distance_from_centre(edge_km)
    ).withColumn("rank", row_number().over(distance_window))
    exceeds_limit = lit(False)
    if crowded_above is not None:
        # One extra road is enough to detect an overfull cell. Spark drops the rest before the shuffle.
        ranked = ranked.filter(col("rank") <= crowded_above + 1)
        exceeds_limit = col("rank") > crowded_above
    candidates = ranked.withColumn(
        "leader", first(struct(*grid.AXES)).over(cumulative_frame(distance_window))
    )
    candidate_list = expr(
        "sort_array(collect_list(struct(ord, segment_id, lat, lon, cos(radians(lat)) AS cos_lat)))"
    )
    return (
        candidates.filter(exceeds_limit | _is_viable_candidate(edge_km))
        .groupBy(*grid.CELL_COLUMNS)
        .agg(
            when(~bool_or(exceeds_limit), candidate_list).alias("in_cell"),
            F.sum(octet_length("segment_id") + _BYTES_PER_CANDIDATE).alias("bytes"),
        )
    )


def enrich_with_segments(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the segment's name, district and coordinates to each row."""
    details = segments.select(
        "segment_id",
        "segment_name",
        "district",
        col("lat").alias("segment_lat"),
        col("lon").alias("segment_lon"),
    )
    return matched.join(details, "segment_id", "left")


def find_neighbour_pairs(
    segments: DataFrame, within_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return ordered pairs of roads strictly less than ``within_km`` apart.

    ``shadowed`` flags a road that has the same coordinates as a neighbour with a lower ``ord``, and so
    can never be matched to a ping.
    """
    roads = segments.select(
        "segment_id", "ord", col("lat").alias("latitude"), col("lon").alias("longitude")
    )
    neighbours = segments.select(
        col("segment_id").alias("neighbour_id"),
        col("ord").alias("other_ord"),
        "lat",
        "lon",
    )
    is_colocated = (col("latitude") == col("lat")) & (col("longitude") == col("lon"))
    return (
        grid.join_within_radius(roads, neighbours, within_km)
        .filter(col("segment_id") != col("neighbour_id"))
        .withColumn("shadowed", is_colocated & (col("other_ord") < col("ord")))
        .select("segment_id", "neighbour_id", "distance_km", "shadowed")
    )
