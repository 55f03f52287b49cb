"""Short-term forecasts per segment, using a time-based train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, struct

from roadpulse.functions.numbers import clamp
from roadpulse.functions.status import (
    CLEAR,
    CONGESTED,
    PLAUSIBLE_SPEED_UPPER_BOUND,
    SLOW,
)
from roadpulse.functions.times import MINUTE, timestamp_literal, add_seconds
from roadpulse.models.features import (
    SPEED_FEATURES,
    with_recent_speeds,
    with_usual_speed,
)
from roadpulse.models.fitting import fit_linear, fit_logistic
from roadpulse.rules import DEFAULT_RULES, StatusRules
from roadpulse.schemas import WINDOW_KEY
from roadpulse.session import materialise


def _build_train_test_examples(
    windows: DataFrame, horizon_seconds: int, train_before: datetime | str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, with features and the target window in the ``later`` struct.

    Examples that start before the cutoff but whose target falls in the test period are excluded from both.
    """
    with_baseline = with_usual_speed(
        windows.select(*WINDOW_KEY, "avg_speed", "vehicle_count", "status"),
        train_before,
    )
    targets = with_baseline.select(
        "segment_id",
        add_seconds("window_start", -horizon_seconds).alias("window_start"),
        struct("window_start", "avg_speed", "speed", "status").alias("later"),
    )
    examples = materialise(
        with_recent_speeds(with_baseline).join(targets, [*WINDOW_KEY])
    )
    cutoff = timestamp_literal(train_before)
    return examples.filter(col("later.window_start") < cutoff), examples.filter(
        col("window_start") >= cutoff
    )


def forecast_speed(
    windows: DataFrame, train_before: datetime | str, horizon_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return the linear regression forecast and the actual speed ``horizon_seconds`` after each test window."""
    train_df, test_df = _build_train_test_examples(
        windows, horizon_seconds, train_before
    )
    features = [col(name) for name in SPEED_FEATURES]
    prediction = fit_linear(
        train_df, features, col("later.speed"), untrained=col("speed")
    )
    return test_df.select(
        *WINDOW_KEY,
        col("avg_speed").alias("current_speed"),
        col("later.avg_speed").alias("actual_speed"),
        clamp(prediction, 0.0, PLAUSIBLE_SPEED_UPPER_BOUND).alias("predicted_speed"),
    )


def predict_congestion_onset(
    windows: DataFrame,
    train_before: datetime | str,
    horizon_seconds: int = 2 * MINUTE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict congestion risk ``horizon_seconds`` after each clear or slow test window, using logistic regression."""
    is_uncongested = col("status").isin(CLEAR, SLOW)
    train_df, test_df = (
        df.filter(is_uncongested)
        for df in _build_train_test_examples(windows, horizon_seconds, train_before)
    )
    features = [
        *map(log, (*SPEED_FEATURES, "vehicle_count", "windows_in_10_minutes")),
        # Risk changes sharply just above the congestion threshold, which a single linear term cannot capture.
        log(clamp("speed", 1.0, 1.5 * rules.slow_above)),
        clamp("mean_of_2_minutes", 0.95 * rules.slow_above, 1.2 * rules.slow_above),
        # Speed drops under about 10% are noise, and the signal saturates at a drop of one third.
        log(clamp(col("best_of_2_minutes") / col("speed"), 1.1, 1.5)),
    ]
    became_congested = col("later.status") == CONGESTED
    risk = fit_logistic(train_df, features, became_congested)
    return test_df.select(
        *WINDOW_KEY, became_congested.alias("became_congested"), risk.alias("risk")
    )
