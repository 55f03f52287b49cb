"""Aggregations and analyses of the status history. Default time ranges match the standard recurring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import congestion, history, incident_log, quality, speeds
from roadpulse.plans.inputs import Inputs

SEASON_START = "2024-09-01T00:00"
SEASON_END = "2025-01-01T00:00"


def history_summary_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = SEASON_START,
    end: str = SEASON_END,
    segment_id: str | None = "rd-0000001",
) -> DataFrame:
    """Aggregate one road's status history by minute.

    Returns one row per minute and stored status, using only windows fully contained in the range. Revisions are
    not deduplicated.
    """
    return history.summarise(
        Inputs(spark, data_dir).history, start, end, "minute", segment_id
    )


def history_summary_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-09-16T08:00",
    end: str = "2024-12-31T23:53",
    segment_id: str | None = None,
) -> DataFrame:
    """Aggregate the status history of all roads by hour.

    Returns one row per hour, road and stored status, with the unweighted mean speed and total ping count.
    """
    return history.summarise(
        Inputs(spark, data_dir).history, start, end, "hour", segment_id
    )


def history_summary_day(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = SEASON_START,
    end: str = SEASON_END,
    segment_id: str | None = "",
) -> DataFrame:
    """Aggregate the status history of all roads by day.

    Returns one row per UTC day, road and stored status. An empty ``segment_id`` selects all roads.
    """
    return history.summarise(
        Inputs(spark, data_dir).history, start, end, "day", segment_id
    )


def history_summary_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = SEASON_START,
    end: str = SEASON_END,
    level: str = "hour",
) -> DataFrame:
    """Aggregate the latest revision of each window, weighting speeds by ping count.

    The result is independent of batch boundaries and has the same columns as the other summaries.
    """
    return history.summarise(
        Inputs(spark, data_dir).history,
        start,
        end,
        level,
        latest_only=True,
        weighted=True,
    )


def history_weighted_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the history by hour, day and month without double-counting revisions or overlapping windows.

    Returns one row per level, period and road. Speeds are weighted by ping count, and the status is recomputed.
    """
    return history.weighted_rollup(Inputs(spark, data_dir).measured_windows)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replayed rows, malformed windows and status/speed mismatches per road and month.

    Use this to check for data quality issues from retried writes and threshold changes before using the history.
    """
    inputs = Inputs(spark, data_dir)
    return history.audit(inputs.history, inputs.segments)


def update_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and roads in each update batch.

    Returns one row per epoch, including its replayed row count and the time range of its windows.
    """
    return history.batch_metrics(Inputs(spark, data_dir).table("status_updates"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage to identify roads with no history or long reporting gaps.

    Returns one row per road in the segment table, with its first and last window, longest gap and gaps over a day.
    """
    inputs = Inputs(spark, data_dir)
    return quality.compute_road_coverage(inputs.history, inputs.segments)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each road's jams, with their start, end and duration.

    A jam is a sequence of overlapping or adjacent congested windows, based on each window's latest revision.
    """
    return congestion.find_jam_episodes(Inputs(spark, data_dir).latest_windows)


def top_congested_segments(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top roads by total jam duration in each district and month.

    A jam's full duration is attributed to the month in which it starts. Ties are broken by segment table order.
    """
    inputs = Inputs(spark, data_dir)
    return congestion.rank_most_congested(
        congestion.find_jam_episodes(inputs.latest_windows), inputs.segments, places
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each road's status transitions that occur within a minute.

    Returns one row per road and status pair, with its share of the transitions from the same source status.
    """
    return congestion.count_status_transitions(Inputs(spark, data_dir).latest_windows)


def network_status_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = SEASON_START,
    end: str = SEASON_END,
) -> DataFrame:
    """Count roads by dashboard status as of each hour in a range.

    Each road in the segment table takes the status of its last completed window, regardless of age, and is unknown
    until its first window completes.
    """
    inputs = Inputs(spark, data_dir)
    return congestion.status_timeline(
        inputs.latest_windows, inputs.segments, start, end
    )


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's typical speed, volume and jam rate by day of week and hour.

    ``days`` is the number of distinct dates that contribute to a row.
    """
    return speeds.compute_weekly_profile(Inputs(spark, data_dir).measured_windows)


def speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's free-flow speed and how often its speed drops well below that.

    Fixed thresholds can classify a minor road as slow and a congested motorway as clear, so each road is compared
    with its own 85th percentile speed instead.
    """
    return speeds.compute_reliability(Inputs(spark, data_dir).measured_windows)


def week_over_week_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's weekly speed with the previous week.

    Weeks start on Monday. No comparison is available if the previous week has no windows.
    """
    return speeds.compare_week_over_week(Inputs(spark, data_dir).measured_windows)


def rolling_speed_status(
    spark: SparkSession, data_dir: str, *, span_seconds: int = 900
) -> DataFrame:
    """Compute each road's rolling mean speed (over 15 minutes by default) to reduce status flapping.

    Returns one row per measured window. The mean is weighted by ping count and never uses later windows.
    """
    return speeds.compute_rolling_speed(
        Inputs(spark, data_dir).measured_windows, span_seconds
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = 300
) -> DataFrame:
    """Interpolate short gaps in each road's speed time series.

    Returns one row per 30 seconds; ``filled`` flags interpolated rows. Longer gaps are left unfilled.
    """
    return speeds.interpolate_gaps(
        Inputs(spark, data_dir).measured_windows, max_gap_seconds
    )


def speed_anomalies(
    spark: SparkSession, data_dir: str, *, spreads: float = 5.0
) -> DataFrame:
    """Detect windows whose speed is an outlier for the road and hour of day.

    The baseline and spread are medians, so they are robust to outliers. Each hour requires at least 30 windows.
    """
    return speeds.detect_anomalies(Inputs(spark, data_dir).measured_windows, spreads)


def speed_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed on ping count for each road.

    Returns one least-squares fit per road with at least 10 windows and more than one distinct ping count.
    """
    return speeds.regress_speed_on_volume(Inputs(spark, data_dir).measured_windows)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the status feed with the incident log to measure detection, lead time and traffic delay.

    Returns one row per report. ``lead_seconds`` is positive if the feed detected the incident first. ``delay`` is
    the seconds lost in the overlapping jams relative to free flow, summed over all pings.
    """
    inputs = Inputs(spark, data_dir)
    return incident_log.incident_impact(
        inputs.table("incident_reports"), inputs.latest_windows
    )
