import itertools
import math
import random
import re

import pytest

from roadpulse import schemas
from roadpulse.operators import sequence_matching
from roadpulse.operators.matching import RoadIndex, find_neighbour_pairs
from roadpulse.operators.polylines import match_to_nearest_polyline
from roadpulse.operators.sequence_matching import match_trips
from roadpulse.session import materialise_and_measure
from roadpulse.sinks.table import EpochTable
from roadpulse.streaming.runner import StreamRun
from tests.made_up import (
    INF,
    NAN,
    at,
    great_circle_km,
    random_point_near,
    collect_sorted_rows,
    table,
)

POINT_SCHEMA = "n int, latitude double, longitude double"
TRACK_SCHEMA = (
    "vehicle_id string, event_time timestamp, latitude double, longitude double"
)
PLACES = [
    (52.0, 13.0),
    (0.0, 0.0),
    (-30.0, 180.0),
    (89.999, 40.0),
    (-89.99, -170.0),
    (45.0, 45.0),
]


def generate_roads_and_points(
    seed, roads_per_place=30, points_per_place=150, spread_km=2.5
):
    rng = random.Random(seed)
    road_coords = [
        random_point_near(rng, *place, spread_km)
        for place in PLACES
        for _ in range(roads_per_place)
    ]
    road_coords += rng.sample(road_coords, 20)
    roads = [
        (f"r{n}", order, *coords)
        for n, (order, coords) in enumerate(
            zip(rng.sample(range(9999), len(road_coords)), road_coords)
        )
    ]
    points = [
        random_point_near(rng, *place, spread_km + 1)
        for place in PLACES
        for _ in range(points_per_place)
    ] + road_coords
    return roads, [(n, *point) for n, point in enumerate(points)]


def brute_force_match(roads, points, radius_km=1.0):
    nearest = (
        min((great_circle_km(lat, lon, *road[2:]), road[1], road[0]) for road in roads)
        for _, lat, lon in points
    )
    return [
        (n, road if distance_km < radius_km else "unknown")
        for n, (distance_km, _, road) in enumerate(nearest)
    ]


def match_with_index(spark, roads, points, **settings):
    index = RoadIndex(table(spark, roads, schemas.SEGMENT_SCHEMA), **settings)
    return collect_sorted_rows(
        index.match(table(spark, points, POINT_SCHEMA)), "n", "segment_id"
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"radius_km": 0.3}, {"radius_km": 40.0}, {"broadcast_limit_bytes": 0}],
)
def test_grid_index_matches_brute_force(spark, settings):
    roads, points = generate_roads_and_points(seed=1)
    assert match_with_index(spark, roads, points, **settings) == brute_force_match(
        roads, points, settings.get("radius_km", 1.0)
    )


def test_dense_cells_are_split_without_dropping_roads(spark):
    rng = random.Random(2)
    road_coords = [random_point_near(rng, 52.0, 13.0, 0.05) for _ in range(200)] + [
        (52.001, 13.001)
    ] * 100
    roads = [(f"r{n}", -n, *coords) for n, coords in enumerate(road_coords)]
    points = [
        (n, *random_point_near(rng, 52.0, 13.0, rng.choice([0.06, 1.2])))
        for n in range(600)
    ]
    index = RoadIndex(table(spark, roads, schemas.SEGMENT_SCHEMA), crowded_above=40)
    assert len(index.layers) > 2
    assert all(
        layer.cells.filter("size(in_cell) > 40").isEmpty() for layer in index.layers
    )
    assert collect_sorted_rows(
        index.match(table(spark, points, POINT_SCHEMA)), "n", "segment_id"
    ) == brute_force_match(roads, points)


def test_stream_matches_with_shuffle_join_when_index_exceeds_broadcast_limit(
    spark, tmp_path
):
    roads, points = generate_roads_and_points(seed=3)
    table(spark, points, POINT_SCHEMA).write.parquet(f"{tmp_path}/in")
    index = RoadIndex(
        table(spark, roads, schemas.SEGMENT_SCHEMA), broadcast_limit_bytes=0
    )
    sink = EpochTable(spark, f"{tmp_path}/out", "n int, segment_id string")
    stream = index.match(
        spark.readStream.schema(POINT_SCHEMA).parquet(f"{tmp_path}/in")
    )
    StreamRun("matching", str(tmp_path)).start(
        stream, sink.write_epoch
    ).awaitTermination()
    assert collect_sorted_rows(sink.read()) == brute_force_match(roads, points)


def test_matching_handles_radius_boundary_ties_and_invalid_coordinates(spark):
    roads = [
        ("east", 2, 10.0, 20.00390625),
        ("west", 1, 10.0, 19.99609375),
        ("lost", 0, NAN, 20.0),
    ]
    degrees_per_km = math.degrees(1 / 6371)
    expected = {
        (10.0, 20.0): "west",
        (10.0 + degrees_per_km * 0.999999, 20.00390625): "east",
        (10.0 + degrees_per_km * 1.000001, 20.00390625): "unknown",
        (10.0, 380.004): "east",
        (170.0, -159.996): "east",
        (NAN, 20.0): "unknown",
        (10.0, INF): "unknown",
        (None, 20.0): "unknown",
        (1e300, -1e300): "unknown",
    }
    assert match_with_index(
        spark, roads, [(n, *point) for n, point in enumerate(expected)]
    ) == list(enumerate(expected.values()))


def test_finds_all_neighbour_pairs_within_distance_limit(spark):
    roads, _ = generate_roads_and_points(seed=4)
    expected = [
        (a[0], b[0], a[2:] == b[2:] and b[1] < a[1])
        for a, b in itertools.permutations(roads, 2)
        if great_circle_km(*a[2:], *b[2:]) < 2
    ]
    result = find_neighbour_pairs(table(spark, roads, schemas.SEGMENT_SCHEMA))
    assert collect_sorted_rows(
        result, "segment_id", "neighbour_id", "shadowed"
    ) == sorted(expected)


def test_polylines_are_matched_along_their_full_length(spark):
    roads = [
        ("highway", 5, 0.0, 179.0, "", "", [(0.0, 179.0), (NAN, 0.0), (0.0, -179.0)]),
        ("spur", 1, 0.01, -179.0, "", "", [(0.0, -179.0), (0.02, -179.0)]),
        ("dot", 2, 30.0, 30.0, "", "", [(31.0, 31.0)]),
        ("wild", 3, 80.0, 9.0, "", "", [(88.0, 9.0), (1e12, 9.0)]),
    ]
    expected = {
        (0.005, 180.0): ("highway", 556),
        (-0.0001, -178.9999): ("spur", 16),
        (0.009, 179.5): ("unknown", None),
        (30.001, 30.0): ("dot", 111),
        (31.0, 31.0): ("unknown", None),
        (89.0, 9.1): ("wild", 194),
    }
    points = table(
        spark, [(n, *point) for n, point in enumerate(expected)], POINT_SCHEMA
    )
    matches = collect_sorted_rows(
        match_to_nearest_polyline(points, table(spark, roads, schemas.SEGMENT_SCHEMA)),
        "n",
        "segment_id",
        "distance_m",
    )
    assert [row[1:] for row in matches] == list(expected.values())


@pytest.mark.parametrize("block_size", [3, 512])
def test_match_trips_finds_minimum_cost_assignment(spark, block_size):
    rng = random.Random(5)
    road_coords = {f"r{n}": random_point_near(rng, 0.0, 180.0, 0.5) for n in range(3)}
    trips = {
        (f"v{vehicle}", trip): [
            (at(9000 * trip + 40 * n), random_point_near(rng, 0.0, 180.0, 1.0))
            for n in range(rng.randint(1, 11))
        ]
        for vehicle in range(8)
        for trip in (1, 2)
    }
    points = table(
        spark,
        [(key[0], time, *point) for key, trip in trips.items() for time, point in trip],
        TRACK_SCHEMA,
    )
    roads = table(
        spark,
        [(road, n, *coords) for n, (road, coords) in enumerate(road_coords.items())],
        schemas.SEGMENT_SCHEMA,
    )
    matches = collect_sorted_rows(match_trips(points, roads, block_size=block_size))

    for key, trip in trips.items():
        distances = [
            {
                road: great_circle_km(*point, *coords)
                for road, coords in road_coords.items()
            }
            for _, point in trip
        ]
        candidates = [
            in_radius
            for km_by_road in distances
            if (in_radius := {road: km for road, km in km_by_road.items() if km < 1})
        ]

        def path_cost(path, candidates=candidates):
            switches = sum(a != b for a, b in itertools.pairwise(path))
            return (
                sum(
                    km_by_road[road]
                    for km_by_road, road in zip(candidates, path, strict=True)
                )
                + 0.2 * switches
            )

        min_cost, rows = min(map(path_cost, itertools.product(*candidates))), [
            row for row in matches if row[:2] == key
        ]
        assert path_cost([row[3] for row in rows]) == pytest.approx(min_cost)
        assert [row[4] for row in rows] == pytest.approx([min_cost] * len(candidates))


def test_match_trips_shuffles_one_row_per_point_regardless_of_candidate_count(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_materialise(df, *metrics):
        df.collect()
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return materialise_and_measure(df, *metrics)

    monkeypatch.setattr(
        sequence_matching, "materialise_and_measure", record_plan_and_materialise
    )
    points = table(
        spark, [("v", at(10 * n), 0.0, 0.0) for n in range(200)], TRACK_SCHEMA
    )
    roads = table(
        spark, [(f"r{n}", n, n * 1e-4, 0.0) for n in range(4)], schemas.SEGMENT_SCHEMA
    )
    assert (
        collect_sorted_rows(match_trips(points, roads), "segment_id", "trip_cost")
        == [("r0", 0.0)] * 200
    )
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plans[0])))
        == 200
    )
