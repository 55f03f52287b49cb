import itertools
import random

import numpy as np
import pytest

from roadpulse import schemas
from roadpulse.operators import bottlenecks, graphs, network, routes, zones
from roadpulse.plans import network as network_plans
from roadpulse.plans.inputs import Inputs
from tests.laws import solve_page_rank
from tests.made_up import (
    at,
    collect_sorted_rows,
    table,
    make_history_row,
    write_data_folder,
)

LINK_SCHEMA = "from_segment string, to_segment string, moves bigint, jumps bigint"


def make_segments(spark, segment_ids):
    return table(
        spark, [(road, n) for n, road in enumerate(segment_ids)], schemas.SEGMENT_SCHEMA
    )


@pytest.mark.parametrize("edges_per_block", [25, graphs.EDGES_PER_BLOCK])
def test_connected_components_are_labelled_by_minimum_node(spark, edges_per_block):
    rng = random.Random(1)
    nodes = rng.sample(list(itertools.product(range(-15, 15), range(-9, 9))), 400)
    chain = nodes[:150]
    star = nodes[150:250]
    sparse = nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *(rng.sample(sparse, 2) for _ in range(80)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    result = graphs.connected_components(
        table(spark, edges * 2, "a array<bigint>, b array<bigint>"), edges_per_block
    )
    assert collect_sorted_rows(result) == sorted(
        (list(node), list(min(members))) for node, members in components.items()
    )


def test_cheapest_routes_match_floyd_warshall(spark):
    rng = random.Random(2)
    links = {
        (rng.randrange(14), rng.randrange(14)): rng.randint(0, 5) for _ in range(35)
    }
    shortest = {pair: (cost, 1) for pair, cost in links.items()}
    for via, a, b in itertools.product(range(14), repeat=3):
        if (a, via) in shortest and (via, b) in shortest:
            shortest[a, b] = min(
                shortest.get((a, b), (999, 0)),
                tuple(np.add(shortest[a, via], shortest[via, b])),
            )
    routes = graphs.cheapest_routes(
        table(
            spark,
            [(*pair, cost) for pair, cost in links.items()],
            "source int, target int, cost bigint",
        ),
        8,
    )
    assert collect_sorted_rows(routes) == sorted(
        (a, b, *route) for (a, b), route in shortest.items() if a != b and route[0] <= 8
    )


def test_routing_and_propagation_converge_over_multiple_iterations(spark):
    links = [(a, b, 1, 1) for n in range(13) for a, b in ((n, n + 1), (n + 1, n))]
    links = table(spark, links, "source int, target int, cost int, weight int")
    pairs = itertools.permutations(range(14), 2)
    assert collect_sorted_rows(graphs.cheapest_routes(links, 99)) == [
        (a, b, abs(a - b), abs(a - b)) for a, b in pairs
    ]
    propagated = graphs.propagate_from_seeds(
        table(spark, [(1, 5.0)], "node int, value double"), links
    )
    assert collect_sorted_rows(propagated) == [(n, 5.0, abs(n - 1)) for n in range(14)]


@pytest.mark.parametrize("origins_per_block", [1, 100])
def test_routes_cross_block_and_area_boundaries(spark, monkeypatch, origins_per_block):
    monkeypatch.setattr(graphs, "_ROUTES_AT_ONCE", 30)
    ring_links = [(n, (n + 1) % 20, 2, n // 5 or None) for n in range(20)]
    ignored_links = [
        (0, 1, 3, 7),
        (4, 4, 0, 0),
        (None, 1, 0, 0),
        (1, None, 0, 0),
        (2, 9, None, 0),
        (0, 19, 15, 0),
    ]
    links = table(
        spark, ring_links + ignored_links, "source int, target int, cost int, area int"
    )
    expected = sorted(
        (n, (n + hops) % 20, 2 * hops, hops) for n in range(20) for hops in range(1, 8)
    )
    assert (
        collect_sorted_rows(graphs.cheapest_routes(links, 14, origins_per_block))
        == expected
    )
    assert (
        collect_sorted_rows(graphs.cheapest_routes(links, 1, origins_per_block)) == []
    )


def test_materialised_route_tables_scale_with_links_not_node_pairs(spark):
    star_links = [(*pair, 1) for n in range(1, 100) for pair in ((0, n), (n, 0))]
    routes = graphs.cheapest_routes(
        table(spark, star_links, "source int, target int, cost int"), 2
    )
    assert routes.count() == 100 * 99
    assert spark.read.parquet(*routes.inputFiles()).count() <= 2 * len(star_links)


def test_page_rank_handles_spider_trap_hub_and_dangling_nodes(spark):
    links = [(n, 0, 1.0) for n in range(5, 30)] + [
        (0, 1, 0.9),
        (0, 3, 0.1),
        (1, 2, 1.0),
        (2, 1, 1.0),
    ]
    ranks = graphs.page_rank(
        spark.range(33).toDF("node"),
        table(spark, links, "source bigint, target bigint, share double"),
    )
    assert dict(ranks.collect()) == pytest.approx(
        solve_page_rank(range(33), links), rel=0.01
    )


def test_propagation_averages_only_neighbours_closer_to_a_seed(spark):
    pairs = ["ab", "bc", "cd", "de", "bf", "fa", "xy"]
    bidirectional_links = [(*pair[::step], 1) for pair in pairs for step in (1, -1)]
    links = table(
        spark, bidirectional_links, "source string, target string, weight int"
    )
    propagated = graphs.propagate_from_seeds(
        table(spark, [("a", 10.0), ("e", 30.0)], "node string, value double"), links
    )
    assert collect_sorted_rows(propagated) == [
        ("a", 10.0, 0),
        ("b", 10.0, 1),
        ("c", 20.0, 2),
        ("d", 30.0, 1),
        ("e", 30.0, 0),
        ("f", 10.0, 1),
    ]


def test_colocated_roads_each_contribute_to_imputed_speed(spark):
    longitudes = {
        "a": 0.0,
        "b": 0.0,
        "c": 0.0,
        "stale": 0.0,
        "d": 0.03,
        "between": 0.015,
        "far": 1.0,
    }
    roads = table(
        spark,
        [(road, n, 0.0, lon) for n, (road, lon) in enumerate(longitudes.items())],
        schemas.SEGMENT_SCHEMA,
    )
    speeds = [
        ("a", 10.0, at(0)),
        ("b", 20.0, at(0)),
        ("c", 30.0, at(0)),
        ("d", 60.0, at(0)),
        ("stale", 99.0, at(-1)),
    ]
    states = table(
        spark, speeds, "segment_id string, avg_speed double, window_end timestamp"
    )
    assert collect_sorted_rows(
        network.impute_speeds_from_neighbours(roads, states, at(0))
    ) == sorted(
        [(road, 0, speed) for road, speed, _ in speeds[:4]]
        + [("stale", 1, 20.0), ("between", 1, 30.0), ("far", None, None)]
    )


def test_jam_clustering_requires_strict_time_overlap(spark):
    jams = {
        "a": (0.0, 0, 60),
        "b": (0.0, 30, 90),
        "c": (0.0, 90, 150),
        "d": (0.01, 89, 90),
        "e": (0.01, 150, 200),
    }
    roads = table(
        spark,
        [(road, n, 0.0, jams[road][0]) for n, road in enumerate(jams)],
        schemas.SEGMENT_SCHEMA,
    )
    episodes = [(road, at(start), at(end)) for road, (_, start, end) in jams.items()]
    clusters = network.cluster_jams(
        table(
            spark,
            episodes,
            "segment_id string, episode_start timestamp, episode_end timestamp",
        ),
        roads,
    )
    assert dict(collect_sorted_rows(clusters, "segment_id", "cluster_segment")) == dict(
        zip("abcde", "aacae")
    )


def test_traffic_zones_split_at_low_volume_links(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abc"]
    links = [
        (a, b, 10) for roads in cliques for a, b in itertools.combinations(roads, 2)
    ] + [
        ("a4", "b0", 4),
        ("b4", "c0", 1),
    ]
    result = zones.assign_traffic_zones(
        table(spark, links, LINK_SCHEMA),
        make_segments(spark, [*itertools.chain(*cliques), "unused"]),
    )
    internal_shares = {"a": 100 / 104, "b": 100 / 101, "c": 1.0}
    assert collect_sorted_rows(
        result, "segment_id", "zone_id", "zone_segments", "internal_share"
    ) == [
        *(
            (road, roads[0], 5, internal_shares[road[0]])
            for roads in cliques
            for road in roads
        ),
        ("unused", "unused", 1, None),
    ]


def test_jams_are_traced_to_root_segment(spark):
    jams = {
        "bridge": (0, 600),
        "ramp": (120, 480),
        "street": (300, 420),
        "later": (900, 990),
        "unlinked": (60, 300),
    }
    windows = [
        make_history_row(road, start, 10.0, 2)
        for road, interval in jams.items()
        for start in range(*interval, 30)
    ]
    windows += [
        make_history_row(road, start, 40.0)
        for road in jams
        for start in range(-9000, -6000, 30)
    ]
    links = table(
        spark,
        [
            ("ramp", "bridge", 9),
            ("street", "ramp", 5),
            ("street", "bridge", 1),
            ("later", "bridge", 9),
        ],
        LINK_SCHEMA,
    )
    roads = make_segments(spark, jams)
    traced_jams = bottlenecks.trace_jam_propagation(
        bottlenecks.jams_with_delay(table(spark, windows, schemas.HISTORY_SCHEMA)),
        links,
        roads,
    )
    assert collect_sorted_rows(
        traced_jams, "segment_id", "cause_segment", "root_segment", "root_start"
    ) == [
        ("bridge", None, "bridge", at(0)),
        ("later", None, "later", at(900)),
        ("ramp", "bridge", "bridge", at(0)),
        ("street", "ramp", "bridge", at(0)),
        ("unlinked", None, "unlinked", at(60)),
    ]
    # Each 30-second window has two pings, each delayed by 75% of the window: 45 seconds in total.
    ranking = bottlenecks.rank_bottlenecks(traced_jams, roads).drop(
        "segment_name", "district"
    )
    assert collect_sorted_rows(ranking) == [
        (1, "bridge", 1, 2, 2, 20 * 45.0, (12 + 4) * 45.0)
    ]


def test_community_detection_converges_quickly_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    iterations, original_mergers = [], zones._mergers
    monkeypatch.setattr(
        zones,
        "_mergers",
        lambda choices, iteration: iterations.append(iteration)
        or original_mergers(choices, iteration),
    )
    links = table(
        spark, [(n, n + 1, 100 + n) for n in range(999)], "a int, b int, weight bigint"
    )
    labels = [
        community
        for _, community in collect_sorted_rows(
            zones.detect_communities(links), "node", "community"
        )
    ]
    assert len(iterations) < 40
    assert 10 < len(set(labels)) == len(list(itertools.groupby(labels))) < 60


def test_widely_spaced_motorway_segments_form_routes_and_propagate_jams(
    spark, tmp_path
):
    """Twenty cars pass segments 4 km apart at 96 km/h. Another tracker jumps between them at an implausible speed."""
    roads = [(f"m{n}", n, 0.0, 0.036 * n, "Motorway") for n in range(7)]
    ping_intervals = {f"car{n}": 150 for n in range(20)} | {"hopper": 2}
    pings = [
        (vehicle, at(interval * n).isoformat(), *roads[n][2:4], 96.0)
        for vehicle, interval in ping_intervals.items()
        for n in range(7)
    ]
    jams = [
        make_history_row(road, start, 5.0)
        for road, onset in (("m2", 0), ("m1", 120))
        for start in range(onset, 600, 30)
    ]
    data_dir = write_data_folder(
        tmp_path, road_segments=roads, pings=pings, status_history=jams
    )

    totals = set(
        collect_sorted_rows(
            network_plans.traffic_zones(spark, data_dir),
            "zone_id",
            "zone_moves",
            "zone_jumps",
        )
    )
    assert [sum(column) for column in list(zip(*totals))[1:]] == [120, 6]
    traced_jams = network_plans.jam_propagation(spark, data_dir)
    assert collect_sorted_rows(traced_jams, "segment_id", "cause_segment") == [
        ("m1", "m2"),
        ("m2", None),
    ]
    frequent_routes = routes.mine_frequent_routes(
        Inputs(spark, data_dir).passages, moves_per_pass=2
    )
    assert collect_sorted_rows(frequent_routes) == [
        ("m0>m1>m2>m3>m4>m5>m6", 7, 20, 20, 900.0)
    ]
