"""Persistent log of input, late and state row counts for each micro-batch."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.sinks.epochs import Epoch
from roadpulse.sinks.table import ParquetTable

# Spark retains progress for a query's last 100 batches, far more than it can run in one poll interval.
_POLL_SECONDS = 5


class ProgressLog(ParquetTable):
    """Stores one row of metrics per non-empty batch. ``late_rows`` is the number of rows dropped by the watermark,
    which Spark counts after each task has partially aggregated its pings by window."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "query string, epoch_id bigint, input_rows bigint, late_rows bigint, state_rows bigint, seconds double"
        super().__init__(spark, path, schema)

    def follow(self, query: StreamingQuery) -> None:
        """Poll the query and record batch metrics until it terminates."""
        terminated, last_batch_id = False, -1
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_batch_id:
                    last_batch_id = progress.batchId
                    metrics = {
                        "query": progress.name,
                        "epoch_id": last_batch_id,
                        "input_rows": progress.numInputRows,
                        "late_rows": sum(
                            operator.numRowsDroppedByWatermark
                            for operator in progress.stateOperators
                        ),
                        "state_rows": sum(
                            operator.numRowsTotal
                            for operator in progress.stateOperators
                        ),
                        "seconds": progress.batchDuration / 1000,
                    }
                    metrics_df = self.spark.range(0, 1, 1, 1).withColumns(
                        {name: lit(x) for name, x in metrics.items()}
                    )
                    self.append(metrics_df, Epoch(last_batch_id, query.id).label)
