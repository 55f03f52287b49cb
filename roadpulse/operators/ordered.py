"""Skew-resistant ordered operations that never send all rows of a key to one task.

A window partitioned only by vehicle or road sends a hot key, such as a shared tracker id or the
busiest bridge, to a single task. These functions expect a ``slice`` column that splits each key's
ordered rows into short ranges. They process each slice separately, and only one or two rows per
slice enter the key-level window. That window grows with the time range, not with traffic volume.
Results are independent of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from roadpulse.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    add_seconds,
    seconds_between,
)
from roadpulse.session import materialise, use_small_partitions

SLICE_COLUMN = "slice"


def with_time_slice(df: DataFrame, time_col: str, seconds: int) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, period_number(time_col, seconds))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_count_if(condition: Column, window: WindowSpec) -> Column:
    return count_if(condition).over(cumulative_frame(window))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: a struct of ``order`` and ``columns`` from the key's preceding row, if any.

    ``order`` must be unique within a key.
    """
    record = struct(order, *columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    lagged = df.withColumns(
        {
            "previous": lag(record).over(slice_window),
            "following": lead(order).over(slice_window),
        }
    )
    is_boundary = col("previous").isNull() | col("following").isNull()
    previous_in_key = coalesce(
        "previous", lag(record).over(Window.partitionBy(*keys).orderBy(order))
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(lagged.filter(is_boundary).withColumn("previous", previous_in_key))
        .drop("following")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    combine_func: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Add the aggregate of ``value`` over all preceding rows with the same key.

    ``combine_func`` merges the aggregate over earlier slices with the one within the slice; either may be null.
    """
    earlier_slices = preceding_frame(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    prefix_aggs = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(agg_func(value).alias("carried"))
        .withColumn("carried", agg_func("carried").over(earlier_slices))
    )
    slice_agg = agg_func(value).over(
        preceding_frame(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order))
    )
    # Apply the window first so the join can reuse its sort order. Joining first would sort the rows twice.
    joined = df.withColumn("in_slice", slice_agg).join(
        prefix_aggs, [*keys, SLICE_COLUMN]
    )
    return joined.withColumn(name, combine_func(col("carried"), col("in_slice"))).drop(
        "carried", "in_slice"
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return with_running_aggregate(
        df, keys, order, F.sum, lit(1), lambda a, b: zeroifnull(a) + zeroifnull(b), name
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, tuple[Column, int]],
    slice_seconds: int,
) -> DataFrame:
    """Add rolling aggregates per key, each over its own trailing range ``(time - seconds, time]``.

    Slices are assigned internally, and rows at the end of a slice are replicated to the next to cover the lookback.
    """
    source_slice = period_number(time_col, slice_seconds)
    last_slice = period_number(
        add_seconds(time_col, max(seconds for _, seconds in aggregates.values())),
        slice_seconds,
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("micros")
    rolling_aggs = {
        name: aggregate.over(
            slice_window.rangeBetween(
                1 - seconds * MICROS_PER_SECOND, Window.currentRow
            )
        )
        for name, (aggregate, seconds) in aggregates.items()
    }
    return (
        df.withColumns(
            {
                "micros": unix_micros(time_col),
                SLICE_COLUMN: explode(sequence(source_slice, last_slice)),
            }
        )
        .withColumns(rolling_aggs)
        .filter(col(SLICE_COLUMN) == source_slice)
        .drop("micros", SLICE_COLUMN)
    )


def with_session_number(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, name: str
) -> DataFrame:
    """Number each key's sessions from 1; a gap strictly longer than ``gap_seconds`` starts a new session.

    Slices must be no longer than the gap. This guarantees that no session starts mid-slice, so only
    the first and last timestamp of each slice are needed.
    """
    sessions = _sessionise_slices(df, keys, time_col, gap_seconds, name).drop(
        "row_count"
    )
    # A shuffle join leaves the rows partitioned by slice, which downstream ordered operations require.
    return df.join(sessions.hint("shuffle_hash"), [*keys, SLICE_COLUMN])


def with_session_position(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    session_col: str,
    name: str,
    size: str,
) -> DataFrame:
    """Like ``with_session_number``, but also add each session's zero-based row index and ``size``, in one shuffle."""
    row_offset = F.sum("row_count").over(
        preceding_frame(Window.partitionBy(*keys, session_col).orderBy(SLICE_COLUMN))
    )
    slices = _sessionise_slices(
        df, keys, time_col, gap_seconds, session_col
    ).withColumn(name, zeroifnull(row_offset))
    slices = slices.withColumn(
        size, F.sum("row_count").over(Window.partitionBy(*keys, session_col))
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)) - 1
    )
    joined = df.join(
        slices.drop("row_count").hint("shuffle_hash"), [*keys, SLICE_COLUMN]
    )
    return joined.withColumn(name, col(name) + index_in_slice)


def _sessionise_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, name: str
) -> DataFrame:
    """Return one row per slice with its ``row_count`` and session number."""
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    continues_session = (
        seconds_between(lag("last").over(key_window), "first") <= gap_seconds
    )
    return (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("row_count"),
        )
        .select(
            *keys,
            SLICE_COLUMN,
            "row_count",
            running_count_if(~continues_session.eqNullSafe(True), key_window)
            .cast("int")
            .alias(name),
        )
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Collapse each run of consecutive rows with the same key and label into one row.

    Timestamps must be unique within a key, and labels must not be null. The output has the keys, the label,
    ``first`` (a struct of the time, label and ``columns`` from the run's first row), ``last`` (the time and
    ``columns`` from its last row), ``row_count`` and ``following`` (the ``first`` of the key's next run).
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    # The first window triggers the sort, so apply it before building the structs that duplicate every column.
    single_row_runs = df.withColumn(
        "continues", col(label) == lag(label).over(slice_window)
    ).select(
        *keys,
        SLICE_COLUMN,
        time_col,
        label,
        "continues",
        struct(time_col, label, *columns).alias("first"),
        struct(time_col, *columns).alias("last"),
        lit(1).alias("row_count"),
    )
    partial_runs = _merge_partial_runs(
        single_row_runs, slice_window, col("continues")
    ).drop("continues")
    boundary_exprs = {
        "opens_slice": lag(time_col).over(slice_window).isNull(),
        "following": lead("first").over(slice_window),
    }
    with use_small_partitions(df.sparkSession):
        partial_runs = materialise(partial_runs.withColumns(boundary_exprs))
    is_boundary = col("opens_slice") | col("following").isNull()
    boundary_runs = partial_runs.filter(is_boundary).withColumn(
        "following", coalesce("following", lead("first").over(key_window))
    )
    merged_runs = _merge_partial_runs(
        boundary_runs,
        key_window,
        col("opens_slice") & (col(label) == lag(label).over(key_window)),
    )
    return merged_runs.unionByName(partial_runs.filter(~is_boundary)).drop(
        SLICE_COLUMN, time_col, "opens_slice"
    )


def _merge_partial_runs(
    partial_runs: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Keep the last row of each run, with the ``first`` and ``row_count`` of the whole run.

    All steps share one window ordering, so the rows are sorted once and no ``groupBy`` is needed.
    """
    cumulative_window = cumulative_frame(window)
    return (
        partial_runs.withColumn("starts", ~continues_run.eqNullSafe(True))
        .withColumns(
            {
                "first": last(when(col("starts"), col("first")), ignorenulls=True).over(
                    cumulative_window
                ),
                "row_count": F.sum("row_count").over(cumulative_window),
                "ends": lead("starts", 1, True).over(window),
            }
        )
        .filter("ends")
        .withColumn("row_count", col("row_count") - lag("row_count", 1, 0).over(window))
        .drop("starts", "ends")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge overlapping or touching intervals per key, first within slices and then across them.

    ``agg_funcs`` maps columns to functions that can re-aggregate their own partial results, such as ``sum`` and ``min``.
    """
    for group_cols in ([*keys, SLICE_COLUMN], keys):
        window = Window.partitionBy(*group_cols).orderBy(start, end)
        starts_after_gap = col(start) > F.max(end).over(preceding_frame(window))
        df = (
            df.withColumn("island", running_count_if(starts_after_gap, window))
            .groupBy(*group_cols, "island")
            .agg(
                F.min(start).alias(start),
                F.max(end).alias(end),
                *(agg_func(c).alias(c) for c, agg_func in agg_funcs.items()),
            )
            .drop("island")
        )
    return df


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    slice_seconds: int,
) -> DataFrame:
    """Add ``version`` to each event: a struct of the key's latest version at or before the event time, or null.

    Version timestamps must be unique within a key. Events are never sorted: each is joined only to the
    versions valid during its slice, using an equi-join that Spark can split when a key is skewed.
    """
    events = with_time_slice(events, event_time, slice_seconds)
    record = struct(
        version_time,
        *(name for name in versions.columns if name not in (key, version_time)),
    )
    versions = with_time_slice(versions, version_time, slice_seconds).select(
        key, SLICE_COLUMN, record.alias("version")
    )

    event_slices = events.select(key, SLICE_COLUMN, lit(True).alias("wanted"))
    previous_version = F.max("version").over(
        preceding_frame(Window.partitionBy(key).orderBy(SLICE_COLUMN))
    )
    slice_start_versions = (
        versions.unionByName(event_slices.distinct(), allowMissingColumns=True)
        .groupBy(key, SLICE_COLUMN)
        .agg(F.max("version").alias("version"), F.max("wanted").alias("wanted"))
        .withColumn("version", previous_version)
        .filter(col("wanted") & col("version").isNotNull())
        .drop("wanted")
    )
    valid_from = col("version")[version_time]
    validity_intervals = versions.unionByName(slice_start_versions).select(
        col(key).alias("span_key"),
        col(SLICE_COLUMN).alias("span_slice"),
        "version",
        lead(valid_from)
        .over(Window.partitionBy(key, SLICE_COLUMN).orderBy(valid_from))
        .alias("valid_to"),
    )
    join_condition = (
        (col(key) == col("span_key"))
        & (col(SLICE_COLUMN) == col("span_slice"))
        & (valid_from <= col(event_time))
        & (col("valid_to").isNull() | (col(event_time) < col("valid_to")))
    )
    return events.join(validity_intervals, join_condition, "left").drop(
        "span_key", "span_slice", "valid_to", SLICE_COLUMN
    )
