"""Helpers for balancing work across Spark tasks and buffering Arrow input in Python workers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col

READ_AHEAD_BYTES = 256 << 20

_TASKS_PER_CORE = 64
_MAX_GROUPS_PER_TASK = 128
_MAX_PARTITIONS = 1 << 24


def group_into_balanced_tasks(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by an integer id below ``num_groups``. Groups are assumed to be similar in cost and assigned round-robin."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_groups, max(_TASKS_PER_CORE * num_cores, num_groups // _MAX_GROUPS_PER_TASK)
    )
    partitioned = df.withColumn(
        "task", (col(group_col) % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", group_col)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping key, allowing Spark to split skewed keys across tasks.

    Skew join optimisation does not apply while the aggregate is in the same stage as the join. The ``coalesce``
    discards the aggregate's output partitioning, which moves it into a separate stage.
    """
    return df.join(agg_df.coalesce(_MAX_PARTITIONS), join_key, how)


def read_ahead(batches: Iterator, limit: int = READ_AHEAD_BYTES) -> Iterator:
    """Yield Arrow batches or tuples of arrays unchanged, once over ``limit`` bytes are buffered or the input ends.

    A worker that writes a large result while input is still pending fills its socket in both directions, which can
    deadlock loopback TCP. Buffering consumes a typically sized partition before the first result is written.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in chain(batches, [None]):
        if batch is not None:
            buffer.append(batch)
            buffered_bytes += _batch_bytes(batch)
        while buffer and (batch is None or buffered_bytes > limit):
            buffered_bytes -= _batch_bytes(buffer[0])
            yield buffer.popleft()
            # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def _batch_bytes(batch: pa.RecordBatch | pa.Array | tuple[pa.Array, ...]) -> int:
    return (
        sum(array.nbytes for array in batch)
        if isinstance(batch, tuple)
        else batch.nbytes
    )


def buffered_arrow_udf(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Like ``arrow_udf``, but buffers input with ``read_ahead``. Use when output is about as large as the input."""

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        def map_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return (
                func(*batch) if isinstance(batch, tuple) else func(batch)
                for batch in read_ahead(batches)
            )

        return arrow_udf(map_batches, return_type)

    return decorator
