"""Label preparation for the classifiers: a deterministic held-out fold and a size-capped training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from roadpulse.llm import corpus

FOLDS = 5


def held_out() -> Column:
    """Flag the one fifth of documents reserved for evaluation. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0).alias("held_out")


def training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one row with ``doc_id`` and a binary ``label`` for each labelled document that is not held out.

    Null ids, labels other than 0 and 1, and documents with conflicting labels are dropped.
    """
    typed_labels = labels.select(
        corpus.doc_id(), col(label_column).cast("int").alias("label")
    )
    return (
        typed_labels.filter(
            col("doc_id").isNotNull() & col("label").isin(0, 1) & ~held_out()
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[list[int], list[int]]:
    """Sample up to ``max_per_class`` document ids for each of labels 0 and 1, in deterministic pseudorandom order."""
    matched_labels = labels.join(
        docs.select(corpus.doc_id()).distinct(), "doc_id", "left_semi"
    )

    def sample_ids(label: int) -> list[int]:
        sample = (
            matched_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_per_class)
        )
        return [row.doc_id for row in sample.collect()]

    return sample_ids(0), sample_ids(1)
