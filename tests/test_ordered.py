"""Time-sliced operators must match a single pass over each key's rows, regardless of slice boundaries."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadpulse.operators import ordered
from roadpulse.operators.quantiles import compute_exact_quantiles
from tests.made_up import at, collect_sorted_rows, table

rng = random.Random(1)
SERIES = {
    key: [
        (at(second), rng.choice("aaab"))
        for second in sorted(rng.sample(range(-600, 600), size))
    ]
    for key, size in {"hot": 400, "sparse": 12, "single": 1}.items()
}
parametrize_slice_seconds = pytest.mark.parametrize("seconds", [1, 20, 100_000])


def make_sliced_series(spark, slice_seconds):
    rows = [(key, *point) for key, points in SERIES.items() for point in points]
    return ordered.with_time_slice(
        table(spark, rows[::-1], "key string, time timestamp, label string"),
        "time",
        slice_seconds,
    )


@parametrize_slice_seconds
def test_previous_row_and_row_index(spark, seconds):
    result = ordered.with_row_index(
        ordered.with_previous_row(
            make_sliced_series(spark, seconds), ["key"], "time", ["label"]
        ),
        ["key"],
        ["time"],
        "n",
    )
    assert collect_sorted_rows(result, "key", "n", "time", "previous") == sorted(
        (key, n, points[n][0], points[n - 1] if n else None)
        for key, points in SERIES.items()
        for n in range(len(points))
    )


def test_row_index_handles_nulls_and_duplicates(spark):
    rows = [
        ("a", 1, 5),
        ("a", 0, 2),
        ("a", 0, 2),
        ("a", 0, None),
        ("", 0, 1),
        (None, 0, 1),
        ("a", None, 1),
    ]
    df = table(spark, rows, f"key string, {ordered.SLICE_COLUMN} int, value int")
    # Rows with a null key or slice are dropped, but null-slice rows still take up their key's first indices.
    expected = [
        ("", 0, 1, 0),
        ("a", 0, None, 1),
        ("a", 0, 2, 2),
        ("a", 0, 2, 3),
        ("a", 1, 5, 4),
    ]
    assert (
        collect_sorted_rows(ordered.with_row_index(df, ["key"], ["value"], "n"))
        == expected
    )
    assert (
        collect_sorted_rows(
            ordered.with_row_index(df.limit(0), ["key"], ["value"], "n")
        )
        == []
    )


@parametrize_slice_seconds
def test_collapse_runs_groups_consecutive_equal_labels(spark, seconds):
    expected = []
    for key, points in SERIES.items():
        runs = [list(run) for _, run in groupby(points, lambda point: point[1])]
        expected += [
            (key, run[0], run[-1][0], len(run), next_run[0])
            for run, next_run in zip(runs, [*runs[1:], [None]])
        ]
    runs = ordered.collapse_runs(
        make_sliced_series(spark, seconds), ["key"], "time", "label"
    )
    assert collect_sorted_rows(
        runs, "key", "first", "last.time", "row_count", "following"
    ) == sorted(expected)


@pytest.mark.parametrize("seconds", [1, 8])
def test_sessions_split_on_inactivity_gap(spark, seconds):
    expected = []
    for key, points in SERIES.items():
        is_session_start = [
            n == 0 or (time - points[n - 1][0]).total_seconds() > 8
            for n, (time, _) in enumerate(points)
        ]
        expected += [
            (key, time, session_number)
            for (time, _), session_number in zip(points, np.cumsum(is_session_start))
        ]
    sessions = ordered.with_session_number(
        make_sliced_series(spark, seconds), ["key"], "time", 8, "session"
    )
    assert collect_sorted_rows(sessions, "key", "time", "session") == sorted(expected)


@parametrize_slice_seconds
def test_rolling_aggregates(spark, seconds):
    rolling_counts = ordered.with_rolling_aggregates(
        make_sliced_series(spark, 1),
        ["key"],
        "time",
        {"recent": (count("*"), 30)},
        seconds,
    )
    assert collect_sorted_rows(rolling_counts, "key", "time", "recent") == sorted(
        (
            key,
            time,
            sum(
                0 <= (time - other_time).total_seconds() < 30
                for other_time, _ in points
            ),
        )
        for key, points in SERIES.items()
        for time, _ in points
    )


@parametrize_slice_seconds
def test_merges_nested_and_adjacent_intervals(spark, seconds):
    intervals = [(0, 100), (10, 20), (50, 60), (100, 110), (111, 120), (115, 116)]
    df = table(
        spark,
        [("k", at(start), at(end), 1) for start, end in intervals],
        "key string, a timestamp, b timestamp, n int",
    )
    merged = ordered.merge_intervals(
        ordered.with_time_slice(df, "a", seconds), ["key"], "a", "b", {"n": F.sum}
    )
    assert collect_sorted_rows(merged) == [
        ("k", at(0), at(110), 4),
        ("k", at(111), at(120), 2),
    ]


@parametrize_slice_seconds
def test_as_of_join_returns_latest_version_at_event_time(spark, seconds):
    events = [
        (key, at(second))
        for key in (*SERIES, "absent")
        for second in range(-700, 700, 9)
    ] * 2
    versions = make_sliced_series(spark, 1).drop(ordered.SLICE_COLUMN)
    joined = ordered.join_as_of(
        table(spark, events, "key string, asked timestamp"),
        versions,
        "key",
        "asked",
        "time",
        seconds,
    )
    assert collect_sorted_rows(joined) == [
        (
            key,
            event_time,
            max(
                (point for point in SERIES.get(key, []) if point[0] <= event_time),
                default=None,
            ),
        )
        for key, event_time in sorted(events)
    ]


def test_quantiles_are_exact(spark):
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 9) for _ in range(500)],
        "narrow": [50 + rng.random() / 1000 for _ in range(100)],
        "repeats": [float(rng.randint(-1, 2)) for _ in range(64)],
        "pair": [1.0, 200.0],
        "single": [-0.0],
    }
    probabilities = {"least": 0.0, "low": 0.15, "median": 0.5, "greatest": 1.0}
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result = {
        row[0]: row[1:]
        for row in compute_exact_quantiles(
            df, ["key"], col("x"), probabilities
        ).collect()
    }
    for key, values in groups.items():
        assert result[key] == pytest.approx(
            (len(values), *np.quantile(values, list(probabilities.values()))), rel=1e-12
        )


def test_collapse_runs_sorts_flat_rows_in_small_partitions(spark, monkeypatch):
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    calls = []

    def record_plan_and_partition_size(df):
        calls.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                spark.conf.get(partition_size_key, None),
            )
        )
        return df

    monkeypatch.setattr(ordered, "materialise", record_plan_and_partition_size)
    df = table(
        spark,
        [("k", at(0), "a", 1.0)],
        "key string, time timestamp, label string, speed double",
    )
    ordered.collapse_runs(
        ordered.with_time_slice(df, "time", 60), ["key"], "time", "label", ["speed"]
    )
    ((plan, partition_size),) = calls
    _, sort_subplan = plan.split("Sort [")
    assert "struct(time" not in sort_subplan
    assert partition_size == "16m" and spark.conf.get(partition_size_key, None) is None
