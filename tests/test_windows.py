import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse import schemas
from roadpulse.operators import history
from roadpulse.operators.cleaning import clean
from roadpulse.operators.windows import compute_window_status
from roadpulse.rules import StatusRules
from tests.made_up import NAN, at, collect_sorted_rows, table, make_history_row

MATCHED_PING_SCHEMA = "segment_id string, event_time timestamp, speed float"


def test_window_includes_start_and_excludes_end(spark):
    pings_df = table(
        spark,
        [("a", at(0), 60.0), ("a", at(59.999999), 10.0), ("a", at(60), NAN)],
        MATCHED_PING_SCHEMA,
    )
    assert collect_sorted_rows(
        compute_window_status(pings_df), "window_start", "vehicle_count", "status"
    ) == [
        (at(-30), 1, "clear"),
        (at(0), 2, "slow"),
        (at(30), 2, None),
        (at(60), 1, None),
    ]


def test_casts_speed_to_float_before_averaging_and_avg_speed_after_classification(
    spark,
):
    speeds_by_segment = {"lone": [45.000001], "crowd": [45.0] * 9 + [45.000004]}
    pings_df = table(
        spark,
        [
            (segment_id, "2025-01-01", 0.0, 0.0, speed)
            for segment_id in speeds_by_segment
            for speed in speeds_by_segment[segment_id]
        ],
        schemas.PING_SCHEMA,
    )
    status_df = compute_window_status(
        clean(pings_df).withColumnRenamed("vehicle_id", "segment_id")
    )
    assert set(collect_sorted_rows(status_df, "segment_id", "avg_speed", "status")) == {
        ("crowd", 45.0, "clear"),
        ("lone", 45.0, "slow"),
    }


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-500, 500), min_size=1),
    st.sampled_from([10, 30]),
    st.integers(1, 3),
)
def test_counts_each_ping_once_per_overlapping_window(
    spark, event_offsets, slide_seconds, windows_per_ping
):
    rules = StatusRules(
        window_seconds=slide_seconds * windows_per_ping,
        slide_seconds=slide_seconds,
        clear_above=5,
        slow_above=1,
    )
    status_rows = compute_window_status(
        table(
            spark,
            [("a", at(offset), 6.0) for offset in event_offsets],
            MATCHED_PING_SCHEMA,
        ),
        rules,
    ).collect()
    assert sum(row.vehicle_count for row in status_rows) == windows_per_ping * len(
        event_offsets
    )
    assert {row.status for row in status_rows} == {"clear"}


@pytest.fixture(scope="module")
def revisions(spark):
    rows = [
        make_history_row("a", -30, 30.0),
        make_history_row("a", 0, 60.0),
        make_history_row("a", 0, 35.0, 2, 90),
        make_history_row("a", 0, 30.0, 3, 180),
    ]
    return table(
        spark,
        [
            *rows,
            make_history_row("a", 600, 40.0),
            make_history_row("B", 0, 10.0),
            make_history_row("B", 3600, 10.0),
        ],
        schemas.HISTORY_SCHEMA,
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("clear", 60.0, 1), ("slow", 35.0, 6)]),
        ({"latest_only": True}, [("slow", 35.0, 4)]),
        ({"latest_only": True, "weighted": True}, [("slow", 32.5, 4)]),
    ],
)
def test_summary_aggregates_all_revisions_unless_latest_only(
    revisions, options, expected
):
    summary_df = history.summarise(revisions, at(0), at(3600), "hour", "a", **options)
    assert (
        collect_sorted_rows(summary_df, "status", "avg_speed_agg", "total_vehicles")
        == expected
    )


def test_time_range_filter_keeps_only_fully_contained_windows(revisions):
    assert history.within(revisions, at(0), at(60)).count() == 4
    assert history.within(revisions, at(0), at(59)).count() == 0
    assert (
        history.within(revisions, "2025-01-01T02:00+02:00", "2025-01-01T00:01Z").count()
        == 4
    )


def test_summary_is_sorted_by_time_then_segment(revisions):
    rows = [
        row[:3]
        for row in history.summarise(
            revisions, at(-60), at(9999), "minute", ""
        ).collect()
    ]
    assert rows == sorted(rows) and len(rows) == 6


@pytest.mark.parametrize(
    "arguments", [(None, at(0), "hour"), (at(0), "", "hour"), (at(0), at(1), "week")]
)
def test_summary_rejects_missing_bounds_or_unsupported_granularity(
    revisions, arguments
):
    with pytest.raises(ValueError):
        history.summarise(revisions, *arguments)
