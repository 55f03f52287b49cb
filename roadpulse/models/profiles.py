"""Cluster segments by their daily speed profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from roadpulse.models.fitting import assemble_features
from roadpulse.session import materialise_and_measure

# The UTC hours of each part of the day.
DAY_PARTS = {
    "night": (20, 21, 22, 23, 0, 1, 2, 3, 4, 5),
    "morning": (6, 7, 8, 9, 10),
    "midday": (11, 12, 13, 14),
    "evening": (15, 16, 17, 18, 19),
}


def daily_profiles(windows: DataFrame, min_windows: int = 20) -> DataFrame:
    """Return each segment's mean speed per day part, relative to its overall mean. Missing day parts default to 1."""
    speed = col("avg_speed")
    hour = F.hour("window_start")
    means = windows.groupBy("segment_id").agg(
        count("*").alias("windows"),
        avg(speed).alias("overall"),
        *(
            avg(when(hour.isin(*hours), speed)).alias(part)
            for part, hours in DAY_PARTS.items()
        ),
    )
    ratios = (
        coalesce(col(part) / col("overall"), lit(1.0)).alias(part) for part in DAY_PARTS
    )
    return means.filter((col("windows") >= min_windows) & (col("overall") > 0)).select(
        "segment_id", *ratios
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add ``cluster_no`` using k-means, run until the centroids converge or the iteration limit is reached."""
    profiles, row_count = materialise_and_measure(profiles, count("*"))
    if not row_count:
        return profiles.withColumn("cluster_no", lit(0))
    features_df = profiles.select("*", assemble_features(list(DAY_PARTS)))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=5,
        maxIter=200,
        tol=0.0,
        predictionCol="cluster_no",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
