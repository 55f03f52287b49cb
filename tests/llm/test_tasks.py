import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from roadpulse.llm.tasks import skew_join_aggregate, read_ahead
from roadpulse.session import overriding


def test_read_ahead_preserves_order_and_respects_byte_limit():
    batches = [pa.array([n]) for n in range(10)]
    consumed = []
    prefetched = read_ahead(
        (consumed.append(batch) or batch for batch in batches),
        limit=3 * batches[0].nbytes,
    )
    assert (next(prefetched), len(consumed)) == (batches[0], 4)
    assert list(prefetched) == batches[1:]


def test_skew_join_aggregate_splits_skewed_partition(spark):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), sha2(col("id").cast("string"), 256).alias("load")
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overriding(spark, scaled_down_conf):
        max_df = skew_join_aggregate(df, df.groupBy("key").count(), "key").agg(
            F.max("count"), F.max("load")
        )
        assert max_df.collect()[0][0] == 20_000
    assert "skew=true" in max_df._jdf.queryExecution().executedPlan().toString()
