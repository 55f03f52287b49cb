import math
import random
from collections import defaultdict

from roadpulse import schemas
from roadpulse.operators import sketches
from tests.made_up import NAN, at, collect_sorted_rows, table

MATCHED_PING_SCHEMA = (
    "segment_id string, event_time timestamp, vehicle_id string, speed float"
)
rng = random.Random(1)
PINGS = [
    (
        rng.choice("aaaaaaabbc"),
        at(rng.uniform(-7200, 7200)),
        f"v{rng.randrange(30_000)}",
        rng.randrange(1, 1200) / 8,
    )
    for _ in range(60_000)
] + [("d", at(0), "v1", 5.0), ("d", at(0), "V1", 7.0)]


def test_distinct_vehicle_estimates_are_within_tolerance_at_every_rollup_level(spark):
    districts = {"a": "North", "b": "North", "c": None, "d": None}
    groups = defaultdict(list)
    for road, time, vehicle, _ in PINGS:
        groups[
            "segment_hour", road, time.replace(minute=0, second=0, microsecond=0)
        ].append(vehicle)
        for level, area in (
            ("segment", road),
            ("district", districts[road] or "unknown"),
            ("network", "all"),
        ):
            groups[level, area, None].append(vehicle)
    pings = table(
        spark, [*PINGS, ("a", at(0), None), ("e", at(0), "")], MATCHED_PING_SCHEMA
    )
    estimates = sketches.estimate_distinct_vehicles(
        pings, table(spark, districts.items(), "segment_id string, district string")
    ).collect()
    assert {row[:3]: row.pings for row in estimates} == {
        key: len(vehicles) for key, vehicles in groups.items()
    }
    assert all(
        math.isclose(row.vehicles, len(set(groups[row[:3]])), rel_tol=0.03)
        for row in estimates
    )


def test_percentile_rank_error_is_within_one_percent(spark):
    pings = table(
        spark,
        [
            *PINGS,
            ("d", at(0), "v", NAN),
            ("d", at(0), "v", 0.0),
            ("e", at(0), "v", 150.0),
        ],
        MATCHED_PING_SCHEMA,
    )
    estimates = sketches.estimate_speed_percentiles(pings).collect()
    assert len(estimates) == 7
    for road, day, count, *percentiles in estimates:
        speeds = sorted(
            ping[3] for ping in PINGS if (ping[0], ping[1].date()) == (road, day)
        )
        assert count == len(speeds)
        for probability, value in zip((0.15, 0.5, 0.85), percentiles):
            assert (
                speeds[int((probability - 0.01) * count)]
                <= value
                <= speeds[int((probability + 0.01) * count)]
            )


def test_finds_heavy_hitters_concentrated_at_start_of_input(spark):
    vehicle_ids = (
        ["flood"] * 7000
        + ["just enough"] * 100
        + ["not quite"] * 99
        + [f"v{n}" for n in range(12_801)]
        + [None, ""] * 900
    )
    heavy_hitters = sketches.find_heavy_hitters(
        table(spark, [(vehicle,) for vehicle in vehicle_ids], schemas.PING_SCHEMA)
    )
    assert collect_sorted_rows(heavy_hitters) == [
        ("flood", 7000, 20_000),
        ("just enough", 100, 20_000),
    ]
