import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpulse.llm import maxscore, proximity_graph, queries
from tests.llm.made_up import sort_rows

EDGE_CASE_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf],
    [-math.inf],
    [],
    [0.0] * 12,
    [0.5],
    [1e6] * 14,
]


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(2)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("shard", "tile", "score", "rank", "query_id")
        ),
    )


def generate_vector_rows(count):
    """Generate random vectors, a third of them identical, followed by edge cases, a duplicate row and a null ID."""
    vectors = np.random.default_rng(0).normal(0, 0.3, (count, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate([*vectors.tolist(), *EDGE_CASE_VECTORS]))
    return [*rows, rows[1], (None, rows[2][1])]


def brute_force_top_k(rows, query_ids, k, preprocess, metric):
    valid = {
        i: v
        for i, v in rows
        if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    dim = max(map(len, valid.values()))
    points = {
        i: p
        for i, v in valid.items()
        if (p := preprocess(np.array(v + [0.0] * (dim - len(v))))) is not None
    }
    for query_id in points.keys() & query_ids:
        ranked = sorted(
            (metric(points[query_id], point), i)
            for i, point in points.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def top_k_by_inner_product(rows, query_ids, k):
    top_k = brute_force_top_k(
        rows,
        query_ids,
        k,
        lambda v: np.floor(64 * v).astype(int),
        lambda a, b: -int(a @ b),
    )
    return sort_rows((*row[:3], -row[3]) for row in top_k)


def top_k_by_distance(rows, query_ids, k):
    return list(
        brute_force_top_k(
            rows, query_ids, k, lambda v: v if v.any() else None, math.dist
        )
    )


def compute_recall(actual, expected):
    distances = {(query_id, i): distance for query_id, _, i, distance in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(expected)
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    return len(hits) / len(expected)


@pytest.mark.parametrize("count, k", [(300, 7), (5, 20)])
def test_maxscore_matches_brute_force_across_shards_and_blocks(spark, count, k):
    rows = generate_vector_rows(count)
    df = table(spark, rows)
    result_df = maxscore.top_inner_products(
        df, df, k, rows_per_shard=110, queries_per_block=200
    )
    assert sort_rows(result_df.collect()) == top_k_by_inner_product(
        rows, set(range(1000)), k
    )


def test_maxscore_prunes_postings():
    rng = np.random.default_rng(0)
    weights = np.floor(rng.normal(0, 8, (5000, 64)))
    index = maxscore.Postings(weights, reach=1e6)
    for query in weights[:20]:
        assert (
            index.top(query, 10)[0].tolist()
            == np.argsort(-weights @ query, kind="stable")[:10].tolist()
        )
    assert index.postings_read < 0.8 * 20 * weights.size


def test_maxscore_excludes_vectors_whose_scores_would_overflow(spark):
    df = table(spark, [(1, [1.0]), (2, [2.0]), (3, [3e38])])
    assert sort_rows(maxscore.top_inner_products(df, df, 5).collect()) == [
        (1, 1, 2, 8192),
        (2, 1, 1, 8192),
    ]


@pytest.mark.parametrize("count, k", [(150, 7), (5, 20)])
def test_search_is_exact_for_graphs_smaller_than_beam_width(spark, count, k):
    rows = generate_vector_rows(count)
    df = table(spark, rows)
    index_df = proximity_graph.build_index(df, rows_per_shard=50)
    actual = proximity_graph.search_index(
        index_df, df, k, queries_per_block=100
    ).collect()
    expected = top_k_by_distance(rows, set(range(1000)), k)
    assert compute_recall(actual, expected) == 1
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        row[:3] for row in expected
    )


def test_recall_on_full_shard_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 1, (proximity_graph.ROWS_PER_SHARD, 64)).astype(np.float32)
    points[::3] = points[0] + 0.05 * points[::3]
    rows = list(enumerate(points.tolist()))
    df = table(spark, rows)
    index_df = proximity_graph.build_index(df)
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "max(size(neighbours))"
    ).first() == (len(rows), 32)
    actual = proximity_graph.search_index(
        index_df, df.filter("vec_id % 100 = 0"), 10
    ).collect()
    assert (
        compute_recall(
            actual, top_k_by_distance(rows, set(range(0, len(rows), 100)), 10)
        )
        >= 0.9
    )


def test_empty_or_single_vector_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert maxscore.top_inner_products(vectors_df, queries_df, 3).collect() == []
        assert (
            proximity_graph.search_index(
                proximity_graph.build_index(vectors_df), queries_df, 3
            ).collect()
            == []
        )


def test_recall_on_sample_data(spark, sample_dir):
    sample_data = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    rows = list(zip(sample_data["vec_id"], sample_data["embedding"]))
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(
            neighbours, top_k_by_distance(rows, set(range(0, len(rows), 100)), 10)
        )
        >= 0.9
    )
