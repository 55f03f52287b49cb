"""Salting for hot keys, whose rows hash partitioning alone cannot spread across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.operators.ordered import preceding_frame
from roadpulse.session import materialise, release_materialised

HOT_KEY_THRESHOLD = 4096

# Capped because the hot key list is broadcast. A key cut by the cap has under 1 / _MAX_HOT_KEYS of the total weight.
_MAX_HOT_KEYS = 1 << 18


def number_hot_key_rows(
    df: DataFrame,
    key: Column,
    limit: int = HOT_KEY_THRESHOLD,
    weight: Column | None = None,
    narrow_part: Column | None = None,
) -> DataFrame:
    """Add a ``copy`` column that numbers the rows of each hot key consecutively from 1.

    A key is hot if it has multiple rows whose total ``weight`` (1 per row by default) exceeds ``limit``. All rows
    are kept, and rows of other keys are not shuffled. Their ``copy`` is null, which Spark's hash functions skip, so
    using it as a salt spreads the hot keys without moving any other rows. Null is treated as a regular key.
    The numbering is arbitrary, but stable across task retries.

    ``narrow_part`` is a cheap part of the key, such as the id in an (id, text) key. If it alone rules out hot keys,
    the rest of the key is not read.
    """
    unsalted = df.withColumn("copy", lit(None).cast("long"))
    if narrow_part is not None:
        partial_key_counts = df.groupBy(narrow_part.alias("part")).count()
        if partial_key_counts.filter(
            col("count") > (limit if weight is None else 1)
        ).isEmpty():
            return unsalted

    weight = lit(1) if weight is None else weight
    keyed = df.select(
        struct("*").alias("row"), xxhash64(key).alias("key"), weight.alias("weight")
    )
    key_totals = keyed.groupBy("key").agg(
        F.sum("weight").alias("total"), count("*").alias("rows")
    )
    over_limit = key_totals.filter((col("total") > limit) & (col("rows") > 1))
    hot_keys = materialise(
        over_limit.orderBy(desc("total"), "key").limit(_MAX_HOT_KEYS).select("key")
    )
    if hot_keys.isEmpty():
        release_materialised(hot_keys)
        return unsalted

    position_columns = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    hot_rows = materialise(
        keyed.join(broadcast(hot_keys), "key", "semi").withColumns(position_columns)
    )
    preceding_count = F.sum("count").over(
        preceding_frame(Window.partitionBy("key").orderBy("part"))
    )
    partition_offsets = (
        hot_rows.groupBy("key", "part")
        .count()
        .withColumn("start", zeroifnull(preceding_count))
    )
    salt = col("start") + row_number().over(
        Window.partitionBy("key", "part").orderBy("serial")
    )
    salted_rows = hot_rows.join(partition_offsets, ["key", "part"]).select(
        "row", salt.alias("copy")
    )
    cold_rows = keyed.join(broadcast(hot_keys), "key", "anti").select(
        "row", lit(None).cast("long").alias("copy")
    )
    return (
        cold_rows.union(salted_rows)
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )
