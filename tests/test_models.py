"""Evaluate models on held-out data and check that it does not leak into training."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from roadpulse import schemas
from roadpulse.models import (
    forecasts,
    incidents,
    profiles,
    road_courses,
    thresholds,
    travel_times,
)
from roadpulse.operators.matching import RoadIndex
from roadpulse.plans import learning
from roadpulse.plans.inputs import Inputs
from tests.comparing import run_reference_query
from tests.made_up import INF, NAN, at, collect_sorted_rows, table, make_history_row

# An incident may be reported shortly before its jam appears in the feed.
TIME_MARGIN = pd.Timedelta(minutes=10)


def squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def assert_unchanged(before, after, join_keys, column):
    joined = before.merge(after, on=join_keys)
    assert len(joined) > 100
    assert joined[f"{column}_x"].to_numpy() == pytest.approx(
        joined[f"{column}_y"].to_numpy(), rel=1e-6
    )


def test_speed_forecast_beats_naive_baselines_without_data_leakage(spark, sample_dir):
    predictions = learning.speed_forecast(spark, sample_dir).toPandas()
    windows = (
        run_reference_query("measured_windows", sample_dir)
        .to_pandas()
        .query("window_start >= '2024-12-01'")
    )
    shifted_windows = windows.assign(
        window_start=windows.window_start - pd.Timedelta(minutes=5)
    )
    assert len(predictions) == len(
        windows.merge(shifted_windows, on=schemas.WINDOW_KEY)
    )
    mse = squared_error(predictions.predicted_speed, predictions.actual_speed)
    assert mse < 0.9 * min(
        predictions.actual_speed.var(),
        squared_error(predictions.current_speed, predictions.actual_speed),
    )

    perturbed_speed = when(col("window_start") > "2024-12-17 08:00:00", 1.0).otherwise(
        col("avg_speed")
    )
    perturbed_predictions = forecasts.forecast_speed(
        Inputs(spark, sample_dir).measured_windows.withColumn(
            "avg_speed", perturbed_speed
        ),
        "2024-12-01",
    )
    assert_unchanged(
        predictions.query("window_start <= '2024-12-17 08:00'"),
        perturbed_predictions.toPandas(),
        schemas.WINDOW_KEY,
        "predicted_speed",
    )


def test_onset_risk_has_high_auc_and_is_calibrated(spark, sample_dir):
    predictions = learning.congestion_onset_risk(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        predictions.risk[predictions.became_congested == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert predictions.risk.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.78
    assert (
        squared_error(predictions.risk, predictions.became_congested)
        < predictions.became_congested.var()
    )


def test_travel_time_model_beats_median_baseline_without_data_leakage(
    spark, sample_dir
):
    predictions = learning.travel_time_model(spark, sample_dir).toPandas()
    passages = run_reference_query("segment_passages", sample_dir).to_pandas().dropna()
    training = passages.query("entered_at < '2025-01-01'")
    assert (
        len(predictions) == len(passages) - len(training)
        and (predictions.predicted_seconds > 0).all()
    )
    baseline_mae = (
        (predictions.travel_seconds - training.travel_seconds.median()).abs().mean()
    )
    assert (
        predictions.travel_seconds - predictions.predicted_seconds
    ).abs().mean() < 0.9 * baseline_mae

    inputs = Inputs(spark, sample_dir)
    truncated_predictions = travel_times.predict_travel_times(
        inputs.track_points.where("event_time < '2025-01-01 08:00'"),
        inputs.roads,
        "2025-01-01",
    )
    assert_unchanged(
        predictions,
        truncated_predictions.toPandas(),
        ["vehicle_id", "entered_at"],
        "predicted_seconds",
    )


def test_learned_map_matcher_beats_nearest_segment_baseline(spark, sample_dir):
    predictions = (
        learning.learned_map_matcher(spark, sample_dir)
        .where("segment_id_actual <> ''")
        .toPandas()
    )
    model_accuracy, baseline_accuracy = (
        (predictions[column] == predictions.segment_id_actual).mean()
        for column in ("predicted_segment", "nearest_segment")
    )
    assert model_accuracy > max(0.93, baseline_accuracy)


def test_unlisted_road_is_learned_from_training_labels_only(spark):
    rng = random.Random(1)
    pings = [
        (at(-9), 60 + n / 10_000 + rng.gauss(0, 5e-5), 10 + n / 5000, "track")
        for n in range(100)
    ]
    expected = {
        (60.0061, 10.0122): "track",
        (60.0, 10.0101): "listed",
        (61.0, 10.0): "unknown",
        (NAN, 10.0): "unknown",
        (60.0, INF): "unknown",
    }
    pings += [(at(n), *position, "held out") for n, position in enumerate(expected)]
    pings_df = table(
        spark,
        pings,
        "event_time timestamp, latitude double, longitude double, segment_id_actual string",
    )
    segments = table(spark, [("listed", 1, 60.0, 10.01)], schemas.SEGMENT_SCHEMA)
    predictions = road_courses.predict_segments(
        pings_df, segments, RoadIndex(segments), at(0)
    )
    assert [
        row[1]
        for row in collect_sorted_rows(predictions, "event_time", "predicted_segment")
    ] == list(expected.values())


def test_profiles_are_normalised_and_four_distinct_profiles_form_four_clusters(spark):
    speed_by_road = {f"flat{n}": 30.0 for n in range(40)} | {
        "a": 10.0,
        "b": 20.0,
        "c": 90.0,
    }
    rows = [
        make_history_row(road, 3600 * hour + 30 * n, speed)
        for road in speed_by_road
        for hour, speed in ((5, 30.0), (6, speed_by_road[road]))
        for n in range(10)
    ]
    rows += [make_history_row("rare", 0, 30.0)] + [
        make_history_row("closed", 30 * n, 0.0) for n in range(20)
    ]
    result = profiles.cluster_profiles(
        profiles.daily_profiles(table(spark, rows, schemas.HISTORY_SCHEMA))
    ).collect()
    assert {row.segment_id for row in result} == set(speed_by_road)
    assert [row[1:5] for row in result if row.segment_id == "a"] == [
        (1.5, 0.5, 1.0, 1.0)
    ]
    assert (
        len({row.cluster_no for row in result}) == len({row[1:] for row in result}) == 4
    )


def test_learned_thresholds_are_close_to_brute_force_optimum(spark):
    rng = random.Random(2)
    speeds = {
        "town": [rng.gauss(rng.choice([12, 35, 35, 70]), 3) for _ in range(330)],
        "cramped": [50.0, 50.001, 50.002] * 30 + [149.0],
        "three": [1.0, 2.0, 2.0, 3.0],
        "two": [10.0, 20.0, 20.0, 0.0, 150.0, NAN],
    }
    windows = table(
        spark,
        [(road, speed) for road in speeds for speed in speeds[road]],
        "segment_id string, avg_speed float",
    )
    segments = table(
        spark, [(road, road) for road in speeds], "segment_id string, district string"
    )
    result = thresholds.learn_thresholds(windows, segments).collect()
    assert {row.district for row in result} == {"town", "cramped", "three"}
    for row in result:
        values = np.sort(np.float32(speeds[row.district])).astype(float)

        def within_class_sse(split_points, values=values):
            return sum(
                len(bucket) * bucket.var()
                for bucket in np.split(
                    values, np.searchsorted(values, split_points, "right")
                )
            )

        assert row.windows == len(values)
        assert row.squared_error == pytest.approx(
            within_class_sse([row.slow_above, row.clear_above]), abs=1e-9
        )
        assert (
            row.squared_error
            <= 1.01
            * min(
                map(within_class_sse, itertools.combinations(np.unique(values)[:-1], 2))
            )
            + 1e-9
        )


def generate_rush_hour_history(rng, days):
    """Yield history rows in which every road is congested at 08:00 each day and free-flowing before and after."""
    for road, day, n in itertools.product("abc", days, range(-10, 22)):
        yield make_history_row(
            road,
            day * 86400 + 8 * 3600 + 30 * n,
            rng.uniform(10, 18) if 0 <= n < 12 else rng.uniform(50, 70),
        )


def get_jam_kinds(spark, rows):
    jams = incidents.detect_incidents(
        table(spark, rows, schemas.HISTORY_SCHEMA),
        table(spark, [], schemas.SEGMENT_SCHEMA),
        at(0),
    )
    return {(row.segment_id, row.episode_start): row.kind for row in jams.collect()}


def test_rush_hour_only_history_has_no_incidents(spark):
    assert (
        list(
            get_jam_kinds(
                spark, generate_rush_hour_history(random.Random(3), range(-20, 20))
            ).values()
        )
        == ["recurring"] * 60
    )


def test_injected_incidents_are_distinguished_from_recurring_congestion(spark):
    """In addition to rush hour, every road has one sharp speed drop later each day, lasting minutes or one window."""
    rng, days = random.Random(3), range(-20, 5)
    rows = list(generate_rush_hour_history(rng, days))
    expected = {}
    for road, day in itertools.product("abc", days):
        (kind, num_windows), slowdown_hour = (
            rng.choice([("incident", 8), ("blip", 1)]),
            10 + day % 13,
        )
        for hour, n in itertools.product(range(10, 23), range(-5, 15)):
            speed = (
                rng.uniform(5, 15)
                if hour == slowdown_hour and 0 <= n < num_windows
                else 60.0
            )
            rows.append(
                make_history_row(road, day * 86400 + hour * 3600 + 30 * n, speed)
            )
        if day >= 0:
            expected[road, at(day * 86400 + 8 * 3600)] = "recurring"
            expected[road, at(day * 86400 + slowdown_hour * 3600)] = kind
    assert get_jam_kinds(spark, rows) == expected


def test_detected_incidents_match_incident_reports(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    jams = learning.incident_detection(spark, data_dir).toPandas().reset_index()
    joined = jams.merge(
        Inputs(spark, data_dir).table("incident_reports").toPandas(), on="segment_id"
    )
    in_episode = joined.started_at.between(
        joined.episode_start - TIME_MARGIN, joined.episode_end
    )
    is_reported = jams.index.isin(joined["index"][in_episode])
    is_flagged = jams.kind == "incident"
    precision = is_reported[is_flagged].mean()
    recall = is_flagged[is_reported].mean()
    assert min(precision, recall) >= 0.8
