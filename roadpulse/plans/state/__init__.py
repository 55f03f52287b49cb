"""Plans for reading, displaying, updating and rebuilding the current road state."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pkgutil import resolve_name
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit

from roadpulse.operators import state
from roadpulse.operators.windows import compute_window_status
from roadpulse.plans.inputs import Inputs
from roadpulse.session import new_scratch_path
from roadpulse.sinks.epochs import iter_epochs
from roadpulse.sinks.key_value import FolderClient, KeyValueClient, KeyValueState
from roadpulse.sinks.state import StateStore
from roadpulse.sinks.table import ParquetTable


def state_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key-value state store into a typed table of current road states.

    Unrelated keys and non-JSON values are skipped. Fields that cannot be parsed are null.
    """
    return Inputs(spark, data_dir).states


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table with each road's current status, colour and display text.

    Roads without state are shown as 'unknown', in grey. Roads missing from the segment table are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return state.build_dashboard(inputs.segments, inputs.states)


def initial_state_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one snapshot message per district for a newly connected client.

    Each message maps segment IDs to their unmodified stored documents. Roads missing from the segment table are
    grouped under 'unknown'. For districts too large for a single message, see ``paged_state_messages``.
    """
    inputs = Inputs(spark, data_dir)
    return state.build_snapshot_messages(
        inputs.table("state_entries"), inputs.segments
    ).drop("page")


def paged_state_messages(
    spark: SparkSession, data_dir: str, *, roads_per_page: int = state.ROADS_PER_PAGE
) -> DataFrame:
    """Build paginated snapshot messages for a newly connected client, keyed by district and page.

    Each road's document appears in exactly one message. Only the last page of a district can be partially filled.
    """
    inputs = Inputs(spark, data_dir)
    return state.build_snapshot_messages(
        inputs.table("state_entries"), inputs.segments, roads_per_page=roads_per_page
    )


def key_value_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    client: Callable[[], KeyValueClient] | str | None = None,
) -> DataFrame:
    """Write each update batch to a key-value store and build the dashboard from the store after each write.

    Returns one row per batch and road in the segment table. ``client`` is a connection factory or a MODULE:FUNCTION
    reference to one. The default store is a new directory under the shared directory, which must then be on a
    mounted file system.
    """
    inputs = Inputs(spark, data_dir)
    store = KeyValueState(
        resolve_name(client)
        if isinstance(client, str)
        else client or _create_folder_client_factory(spark)
    )
    store.load(inputs.table("state_entries"))
    display_schema = "status string, colour string, avg_speed double, count_text string, window_end timestamp"
    dashboard_table = ParquetTable(
        spark,
        new_scratch_path(spark, "boards"),
        f"epoch_id bigint, segment_id string, {display_schema}",
    )
    for updates, epoch in iter_epochs(inputs.table("status_updates")):
        store.write_epoch(updates, epoch)
        dashboard = state.build_dashboard(
            inputs.segments, state.decode(store.entries(inputs.segments))
        )
        dashboard_table.append(dashboard.withColumn("epoch_id", lit(epoch.number)))
    return dashboard_table.read()


def _create_folder_client_factory(spark: SparkSession) -> Callable[[], KeyValueClient]:
    store_uri = urlsplit(new_scratch_path(spark, "key_values"))
    if store_uri.scheme not in ("", "file"):
        raise ValueError(
            "the shared folder is not a mounted one; give the client of a key-value store"
        )
    return partial(FolderClient, store_uri.path)


def state_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the state store with the history; they are written separately and can drift.

    Returns one row per road in either store or in the segment table, with the latest window end from each store and
    the reconciliation result.
    """
    inputs = Inputs(spark, data_dir)
    return state.reconcile_state_with_history(
        inputs.states, inputs.history, inputs.segments
    )


def _upsert_states(inputs: Inputs, policy: str) -> DataFrame:
    store = StateStore(inputs.spark, new_scratch_path(inputs.spark, "state"), policy)
    store.load(inputs.table("state_entries"))
    for updates, epoch in iter_epochs(inputs.table("status_updates")):
        store.write_epoch(updates, epoch)
    return store.states()


def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each update batch into the state store in order, using last-write-wins semantics.

    Returns one row per road. A road's latest window in a batch overwrites the stored one, even if that is newer.
    """
    return _upsert_states(Inputs(spark, data_dir), state.LAST_WRITE).drop(
        "last_epoch_id"
    )


def state_upsert_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each update batch into the state store without letting late data overwrite newer state.

    Returns one row per road, with the epoch that last wrote it, if any.
    """
    return _upsert_states(Inputs(spark, data_dir), state.MONOTONIC)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's state from its latest window of stored pings, to bootstrap a new store.

    Returns one row per road with a matched ping, as it would be read back from the store.
    """
    windows = compute_window_status(Inputs(spark, data_dir).matched_pings)
    return state.decode(state.encode(state.get_latest_windows(windows)))


def state_rebuild(
    spark: SparkSession, data_dir: str, *, moment: str = "2024-12-31T18:00"
) -> DataFrame:
    """Rebuild a lost state store from the history as of ``moment``.

    Returns one row per entry, with its document fields as columns. Rows stored after ``moment`` are ignored.
    """
    store = StateStore(spark, new_scratch_path(spark, "state"))
    store.load(state.get_entries_as_of(Inputs(spark, data_dir).history, moment))
    return store.read().select(
        "state_key", "state_value", inline(array(state.parse_state_document()))
    )
