import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadpulse.functions import geo, json_text, numbers, status, times
from roadpulse.rules import StatusRules
from tests.made_up import INF, NAN, table


def evaluate(spark, function, data_type, values):
    return [
        row[0]
        for row in table(spark, [(value,) for value in values], f"x {data_type}")
        .select(function(col("x")))
        .collect()
    ]


def test_status_upper_thresholds_are_inclusive(spark):
    expected = {
        None: None,
        NAN: None,
        -5.0: "congested",
        20.0: "congested",
        20.01: "slow",
        45.0: "slow",
        45.01: "clear",
        INF: "clear",
    }
    assert evaluate(spark, status.classify, "double", expected) == list(
        expected.values()
    )


def test_plausible_speed_bounds_are_exclusive(spark):
    assert evaluate(
        spark, status.is_plausible, "float", [0.0, 0.1, 149.9, 150.0, NAN]
    ) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_parse_iso_parses_variants_with_microsecond_precision(spark):
    expected = {
        "2024-01-01T07:00:00.5+07:00": datetime(2024, 1, 1, 0, 0, 0, 500000),
        "2024-01-01 00:00:00-03:30": datetime(2024, 1, 1, 3, 30),
        " 2024-02-29T23:59:59.1234569Z ": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2024-01-01": datetime(2024, 1, 1),
    }
    assert evaluate(spark, times.parse_iso, "string", expected) == list(
        expected.values()
    )


def test_parse_iso_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "x",
        "2024",
        "2024-1-1",
        "12:30:00",
        "now",
        "2025-02-30",
        "2024-01-01T25:00:00",
        "01/01/2025 00:00:50",
    ]
    assert evaluate(spark, times.parse_iso, "string", invalid_values) == [None] * len(
        invalid_values
    )


def test_periods_round_down_before_unix_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500000)
    assert evaluate(
        spark, lambda x: times.period_start(x, 30), "timestamp", [timestamp]
    ) == [datetime(1969, 12, 31, 23, 59, 30)]
    assert evaluate(
        spark, lambda x: times.period_number(x, 30), "timestamp", [timestamp]
    ) == [-1]


def test_rounding_uses_exact_float_value(spark):
    values = [float(np.float32(n / 200)) for n in range(-300, 9000, 7)] + [
        20.125,
        20.375,
        1.015,
    ]
    assert evaluate(spark, numbers.round_to_hundredths, "float", values) == [
        round(value, 2) for value in values
    ]


def test_distance_km_returns_great_circle_distance(spark):
    pairs = [
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    distances = table(spark, pairs, "a double, b double, c double, d double").select(
        geo.distance_km(*"abcd")
    )
    assert [row[0] for row in distances.collect()] == pytest.approx(
        [math.radians(6371) * n for n in (90, 1, 180, 0)]
    )


def test_is_json_requires_exactly_one_valid_value(spark):
    # The malformed strings are synthetic test data.
    expected = {
        "{}": True,
        " 17 ": True,
        "null": True,
        None: False,
        "": False,
        "{": False,
        "{} x": False,
        "1,2": False,
        "{'a':1}": False,
    }
    assert evaluate(spark, json_text.is_json, "string", expected) == list(
        expected.values()
    )


def test_display_formatting(spark):
    assert evaluate(spark, status.speed_text, "double", [None, 0.0, -0.0, 1234.56]) == [
        "N/A",
        "0.0",
        "0.0",
        "1234.6",
    ]
    assert evaluate(spark, status.count_text, "int", [None, 0, 1200]) == [
        "N/A",
        "0",
        "1200",
    ]
    assert evaluate(spark, status.colour, "string", ["slow", "unknown", "Slow"]) == [
        "orange",
        "grey",
        None,
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"radius_km": 0},
        {"slide_seconds": 61},
        {"slow_above": 50},
        {"lateness_seconds": -1},
    ],
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(ValueError):
        StatusRules(**setting)
