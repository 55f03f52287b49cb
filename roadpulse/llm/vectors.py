"""Shared vector search helpers: input validation, sharded search over query blocks, and top-k merging."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from roadpulse.llm.arrays import list_lengths
from roadpulse.llm.tasks import group_into_balanced_tasks


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and only finite, non-null vector components."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return df.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite
    )


def to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    vectors = vectors.combine_chunks()
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, -(-df.count() // rows_per_partition))


def hash_partition_id(num_partitions: int) -> Column:
    """Return a partition id below ``num_partitions``. The hash includes ``vec_id`` to spread duplicate vectors."""
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))


def search_shards(
    index: DataFrame,
    num_shards: int,
    queries: DataFrame,
    queries_per_block: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Call ``search_fn`` once for each pair of index ``shard`` and query block, without broadcasting either side."""
    num_blocks = partition_count(queries, queries_per_block)
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1).cast("long")))
    )
    left = replicated_index.withColumn("tile", col("shard") * num_blocks + col("block"))
    right = replicated_queries.select(
        col("vec_id").alias("query_id"),
        col("embedding").alias("query"),
        (col("shard") * num_blocks + hash_partition_id(num_blocks)).alias("tile"),
    )
    schema = f"query_id long, vec_id long, score {score_type}"

    def search_if_nonempty(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_fn(shard, block) if len(shard) and len(block) else pa.table({})

    tiles = group_into_balanced_tasks(left, "tile", num_shards * num_blocks).cogroup(
        group_into_balanced_tasks(right, "tile", num_shards * num_blocks)
    )
    return tiles.applyInArrow(search_if_nonempty, schema)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the lexicographically largest embedding."""
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def merge_top_k(candidates: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Merge per-shard results into the top ``k`` per query, breaking ties by the smaller id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
