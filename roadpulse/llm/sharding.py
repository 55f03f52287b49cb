"""Sharding by weighted rendezvous hashing, in native expressions only."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.crowds import HOT_KEY_THRESHOLD, number_hot_key_rows
from roadpulse.operators.ordered import preceding_frame

# All shards together are numbered in about this many slices, each of which one task sorts.
SLICES = 1 << 14

_UNIFORM_BITS = 52


def equal_weights(shards: int) -> dict[int, float]:
    return dict.fromkeys(range(shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins the key, each with a chance in proportion to its weight.

    Every shard draws an exponential waiting time from the key and its own number, and the shortest wins; the
    smaller number wins a tie. No draw depends on the other shards, so adding or enlarging a shard moves records
    only into it, and removing one moves only its own. Keys are hashed as text, so that changing a column from int
    to long moves nothing. Null is a key like any other.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all zero")

    def bid(shard: int, weight: float) -> Column:
        bits = shiftrightunsigned(
            xxhash64(xxhash64(key.cast("string")), lit(shard)), 64 - _UNIFORM_BITS
        )
        wait = -log((bits + 0.5) / (1 << _UNIFORM_BITS)) / weight
        return struct(wait.alias("wait"), lit(shard).alias("shard"))

    return array_min(
        array(*(bid(shard, weight) for shard, weight in weights.items() if weight))
    )["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    order: str = "doc_id",
    slices: int = SLICES,
    crowd_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add each row's ``shard``, which its key decides, and its ``slot`` there, gapless from 0.

    Slots follow a hash of ``order``, so a shard is shuffled, the same way in every run, and a key that many rows
    share does not land in one task. Rows that tie in ``order``, as repeated rows and null ids do, get neighbouring
    slots in no set order; more than ``crowd_rows`` of them are scattered over the shard. Other columns pass through.
    """
    per_shard = max(1, slices // max(1, len(weights)))
    shard = rendezvous_shard(col(key), weights)
    tie = col(order).cast("string")
    sharded = rows.select(
        struct("*").alias("row"), shard.alias("shard"), tie.alias("tie")
    )
    draw = shiftrightunsigned(xxhash64("tie", "copy"), 32)
    placed = number_hot_key_rows(sharded, col("tie"), crowd_rows).withColumns(
        {"slice": shiftright(draw * per_shard, 32), "draw": draw}
    )
    earlier = F.sum("count").over(
        preceding_frame(Window.partitionBy("shard").orderBy("slice"))
    )
    # One row per slice, whatever the size of the table.
    first_slots = (
        placed.groupBy("shard", "slice")
        .count()
        .withColumn("first_slot", zeroifnull(earlier))
    )
    in_slice = (
        row_number().over(Window.partitionBy("shard", "slice").orderBy("draw", "tie"))
        - 1
    )
    return (
        placed.join(broadcast(first_slots), ["shard", "slice"])
        .withColumn("slot", col("first_slot") + in_slice)
        .select(
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col("slot"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new table with a folder per shard. Its files, in name order, hold the slots in order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
