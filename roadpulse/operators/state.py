"""Current state per segment: key-value serialisation, upserts and dashboard views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    from_json,
    inline,
    isnan,
    lit,
    nullif,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    when,
    zeroifnull,
)

from roadpulse import schemas
from roadpulse.functions.json_text import is_json, quote_json_string
from roadpulse.functions.numbers import round_to_hundredths
from roadpulse.functions.status import (
    UNKNOWN,
    colour,
    count_text,
    coalesce_unknown,
    speed_text,
)
from roadpulse.functions.times import (
    timestamp_literal,
    format_iso_timestamp,
    parse_iso,
    seconds_between,
)
from roadpulse.operators.ordered import SLICE_COLUMN, with_row_index

KEY_PREFIX = "segment:"
# Message types sent to clients.
INITIAL_STATE = "initial_state"
TRAFFIC_UPDATE = "traffic_update"
ROADS_PER_PAGE = 500
_SLICES_PER_DISTRICT = 1024

# Sort order for selecting a segment's latest window; the columns after the first break ties.
LATEST_ORDER_COLUMNS = ("window_end", "vehicle_count", "avg_speed", "status")
LAST_WRITE, MONOTONIC = POLICIES = ("last_write", "monotonic")

_INFINITE_SPEED_PATTERN = r'^(?<field>\{"avg_speed":)"(?<sign>-?)Infinity"'


def get_latest_windows(
    windows: DataFrame,
    keys: Sequence[str] = ("segment_id",),
    order: Sequence[str] = LATEST_ORDER_COLUMNS,
) -> DataFrame:
    """Return the key and ``order`` columns of each group's last row by ``order``. Null sorts first and NaN last."""
    return (
        windows.groupBy(*keys)
        .agg(F.max(struct(*order)).alias("newest"))
        .select(*keys, "newest.*")
    )


def encode(windows: DataFrame) -> DataFrame:
    """Serialise each window as a state entry, rounding the speed to two decimals and keeping null fields."""
    speed = col("avg_speed")
    document = struct(
        when(~isnan(speed), round_to_hundredths(speed)).alias("avg_speed"),
        zeroifnull("vehicle_count").alias("vehicle_count"),
        coalesce_unknown("status").alias("status"),
        format_iso_timestamp("window_end").alias("window_end"),
    )
    json_text = to_json(document, {"ignoreNullFields": "false"})
    # JSON has no infinity, so Spark writes it as a string. Use 1e999, which overflows a double and parses as infinity.
    value = regexp_replace(json_text, _INFINITE_SPEED_PATTERN, "${field}${sign}1e999")
    return windows.select(
        concat(lit(KEY_PREFIX), "segment_id").alias("state_key"),
        value.alias("state_value"),
    )


def parse_state_document() -> Column:
    """Parse ``state_value`` into a struct of its four fields. Missing or wrongly typed fields are null."""
    return from_json("state_value", schemas.STATE_DOCUMENT_SCHEMA)


def filter_road_entries(entries: DataFrame) -> DataFrame:
    """Keep segment entries with valid JSON and extract ``segment_id``, which may contain colons, from the key."""
    key = col("state_key")
    valid_entries = entries.filter(
        key.startswith(KEY_PREFIX) & is_json(col("state_value"))
    )
    return valid_entries.withColumn("segment_id", substr(key, lit(len(KEY_PREFIX) + 1)))


def decode(entries: DataFrame) -> DataFrame:
    """Deserialise entries into typed segment states, followed by any input columns other than the key and value."""
    extra_columns = entries.drop("state_key", "state_value").columns
    states = filter_road_entries(entries).select(
        "segment_id", inline(array(parse_state_document())), *extra_columns
    )
    return states.withColumn("window_end", parse_iso(col("window_end")))


def apply_epoch(
    entries: DataFrame, updates: DataFrame, epoch_id: int, policy: str = LAST_WRITE
) -> DataFrame:
    """Upsert each segment's latest window from one batch and return the updated state entries.

    Under ``last_write`` a batch of late pings can overwrite newer state; under ``monotonic`` an
    entry with a later window is kept. All other entries pass through byte for byte.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {', '.join(POLICIES)}, not {policy!r}")
    latest_updates = get_latest_windows(updates)
    if policy == MONOTONIC:
        stored = decode(entries).select(
            "segment_id", col("window_end").alias("stored_end")
        )
        is_current = col("stored_end").isNull() | (
            col("window_end") >= col("stored_end")
        )
        latest_updates = latest_updates.join(stored, "segment_id", "left").filter(
            is_current
        )
    upserts = encode(latest_updates).withColumnRenamed("state_value", "new_value")
    return entries.join(upserts, "state_key", "full").select(
        "state_key",
        coalesce("new_value", "state_value").alias("state_value"),
        when(col("new_value").isNotNull(), epoch_id)
        .otherwise(col("last_epoch_id"))
        .alias("last_epoch_id"),
    )


def get_entries_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Rebuild the state entries from the revisions processed at or before ``as_of``."""
    order = ("window_end", "processing_time", *LATEST_ORDER_COLUMNS[1:])
    latest = get_latest_windows(
        history.filter(col("processing_time") <= timestamp_literal(as_of)), order=order
    )
    return encode(latest.withColumn("status", nullif("status", lit(""))))


def build_snapshot_messages(
    entries: DataFrame,
    segments: DataFrame,
    message_type: str = INITIAL_STATE,
    roads_per_page: int | None = None,
) -> DataFrame:
    """Build one JSON message per district and page, mapping each segment id to its stored document.

    A message is a single value, so set ``roads_per_page`` to paginate large districts: pages start at 0, and no task
    processes a whole district. Without it, each district is one page. An empty store yields one empty message.
    """
    states = filter_road_entries(entries)
    enriched = states.join(
        segments.select("segment_id", "district"), "segment_id", "left"
    ).fillna({"district": UNKNOWN})
    page = lit(0)
    if roads_per_page:
        sliced = enriched.withColumn(
            SLICE_COLUMN, pmod(F.hash("segment_id"), lit(_SLICES_PER_DISTRICT))
        )
        enriched = with_row_index(sliced, ["district"], ["segment_id"], "position")
        page = floor(col("position") / roads_per_page).cast("int")
    json_member = concat(quote_json_string(col("segment_id")), lit(":"), "state_value")
    pages = enriched.groupBy("district", page.alias("page")).agg(
        count("*").alias("segments"),
        array_join(sort_array(collect_list(json_member)), ",").alias("members"),
    )
    empty_page = (
        states.agg(count("*").alias("segments"))
        .filter(col("segments") == 0)
        .withColumns({"district": lit(UNKNOWN), "page": lit(0), "members": lit("")})
    )
    message = concat(
        lit('{"type":'),
        quote_json_string(lit(message_type)),
        lit(',"data":{'),
        "members",
        lit("}}"),
    )
    return pages.unionByName(empty_page).select(
        "district", "page", "segments", message.alias("message")
    )


def build_dashboard(segments: DataFrame, states: DataFrame) -> DataFrame:
    """Build the dashboard table: every row of ``segments`` with its status, colour and display strings."""
    status = coalesce_unknown(nullif("status", lit("")))
    return segments.join(states, "segment_id", "left").select(
        "segment_id",
        "segment_name",
        status.alias("status"),
        colour(status).alias("colour"),
        "avg_speed",
        speed_text(col("avg_speed")).alias("speed_text"),
        count_text(col("vehicle_count")).alias("count_text"),
        "window_end",
    )


def reconcile_state_with_history(
    states: DataFrame, history: DataFrame, segments: DataFrame
) -> DataFrame:
    """Report how far the state lags behind the history for every segment present in any input."""
    combined = (
        history.select("segment_id", col("window_end").alias("history_end"))
        .unionByName(
            states.select("segment_id", col("window_end").alias("state_end")),
            allowMissingColumns=True,
        )
        .unionByName(segments.select("segment_id", "ord"), allowMissingColumns=True)
    )
    per_segment = combined.groupBy("segment_id").agg(
        (count("ord") > 0).alias("listed"),
        F.max("state_end").alias("state_end"),
        F.max("history_end").alias("history_end"),
    )
    lag = seconds_between("state_end", "history_end")
    no_state = col("state_end").isNull()
    no_history = col("history_end").isNull()
    sync_status = (
        when(no_state & no_history, "no_data")
        .when(no_state, "no_state")
        .when(no_history, "no_history")
        .when(lag > 0, "state_behind")
        .when(lag < 0, "state_ahead")
        .otherwise("level")
    )
    return per_segment.withColumns({"lag_seconds": lag, "verdict": sync_status})
