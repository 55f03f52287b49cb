"""Unsupervised incident detection: distinguish sudden incidents from normal congestion.

Historical data gives the jam frequency and severity per segment and hour, and the normal variation in speed. A new
jam is an incident only if all three alternative explanations are unlikely, so the result may contain no incidents:

- recurring congestion: the segment often has jams of similar severity at that hour;
- normal fluctuation: traffic before and after the jam was barely faster, and just crossed the threshold;
- measurement noise: the jam is short enough to have been caused by one or two bad pings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    median,
    percentile_approx,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.functions.status import CONGESTED
from roadpulse.functions.times import MINUTE, timestamp_literal, period_number
from roadpulse.models.features import time_of_day, with_usual_speed
from roadpulse.operators.congestion import find_jam_episodes
from roadpulse.operators.history import is_measured
from roadpulse.session import materialise_and_measure

# A jam is an incident when the summed likelihood of the alternative explanations is below this threshold.
SIGNIFICANCE = 0.15

_MIN_SPREAD = 0.2
_MAD_TO_STDDEV = 1.4826
_SURROUNDING_SECONDS = 5 * MINUTE
# One bad ping affects two overlapping windows. Each extra window multiplies the noise likelihood by the decay factor.
_NOISE_WINDOWS, _NOISE_DECAY = 2, 0.3


def detect_incidents(
    windows: DataFrame, segments: DataFrame, train_before: datetime | str
) -> DataFrame:
    """Return jams from the cutoff onwards with ``incident_probability`` and ``kind`` (incident, blip or recurring).

    ``usual_jam_rate`` approximates the fraction of training days on which the segment was congested at that hour.
    ``suddenness`` is the log ratio of the surrounding speed (or the baseline, if unavailable) to the jam's speed.
    """
    is_training = col("window_start") < timestamp_literal(train_before)
    log_speed = col("level")
    metric_cols = {
        "level": log("speed"),
        "usual_level": log("usual_speed"),
        "measured": lit(1),
    }
    measured, median_abs_residual = materialise_and_measure(
        with_usual_speed(windows.filter(is_measured()), train_before).withColumns(
            metric_cols
        ),
        percentile_approx(
            when(is_training, F.abs(log_speed - col("usual_level"))), 0.5
        ),
    )
    stddev = max(_MIN_SPREAD, _MAD_TO_STDDEV * (median_abs_residual or 0))

    def slowdown_likelihood(reference_log_speed: Column) -> Column:
        return exp(
            -F.pow(greatest(reference_log_speed - log_speed, lit(0)) / stddev, 2) / 2
        )

    # Windows without a valid speed still belong to their jam, but do not contribute to its metrics.
    all_windows = measured.unionByName(
        windows.filter(~is_measured()), allowMissingColumns=True
    )
    jams = find_jam_episodes(all_windows, list(metric_cols)).filter(
        col("episode_start") >= timestamp_literal(train_before)
    )
    means = {name: try_divide(name, "measured") for name in ("level", "usual_level")}
    jams = _with_surrounding_level(
        jams.withColumns(means | time_of_day("episode_start")), measured
    )
    jams = jams.join(
        _historical_jam_stats(measured.filter(is_training)),
        ["segment_id", *time_of_day("episode_start")],
        "left",
    )

    expected_log_speed = coalesce("surrounding_level", "usual_level")
    jam_rate = zeroifnull("usual_jam_rate")
    recurring_score = jam_rate * slowdown_likelihood(
        col("usual_jam_level")
    ) + slowdown_likelihood(expected_log_speed)
    noise_score = F.pow(
        _NOISE_DECAY, greatest(col("measured") - _NOISE_WINDOWS, lit(0))
    )
    probability = SIGNIFICANCE / (SIGNIFICANCE + recurring_score + noise_score)
    return jams.join(
        segments.select("segment_id", "segment_name", "district"), "segment_id", "left"
    ).select(
        "segment_id",
        "segment_name",
        "district",
        "episode_start",
        "episode_end",
        "min_speed",
        jam_rate.alias("usual_jam_rate"),
        (expected_log_speed - log_speed).alias("suddenness"),
        probability.alias("incident_probability"),
        when(probability > 0.5, "incident")
        .when(noise_score > recurring_score, "blip")
        .otherwise("recurring")
        .alias("kind"),
    )


def _historical_jam_stats(windows: DataFrame) -> DataFrame:
    """Return the jam rate and median jam log speed per segment, hour and day type.

    One congested day is excluded from the rate, since it may itself have been an incident.
    """
    group_keys = ["segment_id", *time_of_day("window_start")]
    return (
        windows.withColumns(time_of_day("window_start"))
        .groupBy(*group_keys, to_date("window_start"))
        .agg(avg(when(col("status") == CONGESTED, col("level"))).alias("jam_level"))
        .groupBy(group_keys)
        .agg(
            (greatest(count("jam_level") - 1, lit(0)) / count("*")).alias(
                "usual_jam_rate"
            ),
            median("jam_level").alias("usual_jam_level"),
        )
    )


def _with_surrounding_level(jams: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``surrounding_level``: the segment's mean uncongested log speed near the jam's start and end, or null."""
    uncongested_totals = (
        windows.filter(col("status") != CONGESTED)
        .groupBy(
            "segment_id",
            period_number("window_start", _SURROUNDING_SECONDS).alias("period"),
        )
        .agg(F.sum("level").alias("total"), count("*").alias("count"))
    )
    start_period, end_period = (
        period_number(name, _SURROUNDING_SECONDS)
        for name in ("episode_start", "episode_end")
    )
    return (
        jams.withColumn(
            "period",
            explode(
                array_distinct(
                    array(start_period - 1, start_period, end_period, end_period + 1)
                )
            ),
        )
        .join(uncongested_totals, ["segment_id", "period"], "left")
        .groupBy(jams.columns)
        .agg((F.sum("total") / F.sum("count")).alias("surrounding_level"))
    )
