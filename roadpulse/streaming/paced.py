"""Read a stored topic in batches with a maximum message count, emulating a broker's rate limit."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from roadpulse.files import Folder
from roadpulse.operators.ordered import SLICE_COLUMN, with_row_index
from roadpulse.operators.quality import offset_slice
from roadpulse.session import cached
from roadpulse.sinks.epochs import Epoch
from roadpulse.streaming.runner import BatchHandler

# The last consumed offset in each partition.
Offsets = Mapping[str, int]

_MAX_PLANNED_BATCHES = 10_000


def catch_up(
    messages: DataFrame, max_messages: int, checkpoint: str, handler: BatchHandler
) -> None:
    """Pass all messages after the checkpoint to ``handler``, batched in offset order within each partition.

    Spark's file source cannot limit the rows per batch, so this maintains its own offset log. Offset ranges are
    logged before a batch is processed, and a restart first replays the last logged batch with the same epoch.
    Messages are not copied: the ranges are computed from the offsets alone and pushed down to the scan.
    """
    if max_messages < 1:
        raise ValueError("the cap must be at least one message")
    offset_log = Folder(messages.sparkSession, f"{checkpoint}/ranges")

    def process_batch(batch: dict) -> None:
        with cached(
            messages.filter(
                _is_after_offsets(batch["after"]) & ~_is_after_offsets(batch["upto"])
            )
        ) as batch_df:
            handler(batch_df, Epoch(batch["number"], batch["feed"]))

    batch = {"feed": uuid.uuid4().hex, "number": -1, "upto": {}}
    if log_files := offset_log.names():
        process_batch(batch := json.loads(offset_log.read_text(log_files[-1])))
    while planned_offsets := list(
        _plan_batch_end_offsets(
            messages.filter(_is_after_offsets(batch["upto"])), max_messages
        )
    ):
        for end_offsets in planned_offsets:
            batch |= {
                "number": batch["number"] + 1,
                "after": batch["upto"],
                "upto": batch["upto"] | end_offsets,
            }
            offset_log.write_text(f"{batch['number']:012d}", json.dumps(batch))
            process_batch(batch)


def _is_after_offsets(offsets: Offsets) -> Column:
    partition = col("msg_partition")
    offset = col("msg_offset")
    return reduce(
        lambda a, b: a & b,
        (
            (partition != int(p)) | (offset > last_offset)
            for p, last_offset in offsets.items()
        ),
        lit(True),
    )


def _plan_batch_end_offsets(backlog: DataFrame, max_messages: int) -> Iterator[Offsets]:
    """Yield the end offsets of each upcoming batch. Batches are sized by row count because offsets can have gaps."""
    positions = backlog.select("msg_partition", "msg_offset")
    total_count, non_null_count = positions.agg(
        count("*"), expr("count(msg_partition, msg_offset)")
    ).first()
    if non_null_count < total_count:
        raise ValueError("every message needs a partition and an offset")
    if not total_count:
        return
    sliced = positions.withColumn(
        SLICE_COLUMN,
        struct(offset_slice(total_count).alias("offsets"), "msg_partition"),
    )
    end_offsets = (
        with_row_index(sliced, [], ["msg_offset"], "position")
        .groupBy(
            expr(f"position DIV {max_messages}").alias("batch"),
            col("msg_partition").cast("string"),
        )
        .agg(F.max("msg_offset").alias("last"))
        .filter(col("batch") < _MAX_PLANNED_BATCHES)
        .groupBy("batch")
        .agg(map_from_entries(collect_list(struct("msg_partition", "last"))))
    )
    yield from (offsets for _, offsets in sorted(end_offsets.collect()))
