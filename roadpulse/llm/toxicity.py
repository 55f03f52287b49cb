"""Toxicity detection using a text-only convolutional classifier and per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm import corpus
from roadpulse.llm.arrays import lengths_to_offsets, list_array, list_lengths
from roadpulse.llm.labels import balanced_sample
from roadpulse.llm.tasks import buffered_arrow_udf, skew_join_aggregate
from roadpulse.llm.text_cnn import TextCnn, word_codes
from roadpulse.llm.words import map_in_chunks
from roadpulse.operators.ordered import preceding_frame
from roadpulse.session import materialise, release_materialised

DEFAULT_THRESHOLD = 0.5

# Training runs on the driver with full texts, so its sample is capped. Scoring and calibration are not capped.
DOCUMENTS_PER_CLASS = 4_000
WORDS_PER_CLASS = 2_500_000

_THRESHOLD_STEPS = 100
# A threshold at either end of the range must avoid this many errors to be preferred to the default.
_THRESHOLD_SHIFT_PENALTY = 4


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = DOCUMENTS_PER_CLASS,
    words_per_class: int = WORDS_PER_CLASS,
) -> TextCnn:
    """Train on a deterministic, deduplicated random sample, capped by document and word count per class."""
    spark = corpus.configure_session(docs.sparkSession)
    clean_ids, toxic_ids = balanced_sample(docs, labels, docs_per_class)
    sample_columns = {
        "doc_id": np.array(clean_ids + toxic_ids, np.int64),
        "label": np.repeat([0, 1], [len(clean_ids), len(toxic_ids)]),
    }
    sampled_ids = spark.createDataFrame(
        pa.table(sample_columns | {"turn": np.arange(len(clean_ids + toxic_ids))})
    )

    @buffered_arrow_udf("array<long>")
    def encode(texts: pa.Array) -> pa.Array:
        def encode_chunk(chunk: pa.Array) -> pa.Array:
            codes, counts = word_codes(chunk)
            return list_array(lengths_to_offsets(counts), codes)

        return map_in_chunks(encode_chunk, texts)

    texts = docs.select(corpus.doc_id(), make_valid_utf8(corpus.text()).alias("text"))
    deduplicated = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
    )
    encoded = deduplicated.select("label", "turn", encode("text").alias("codes"))
    sample = materialise(
        encoded.groupBy("label", "turn").agg(F.max("codes").alias("codes"))
    )

    word_budget = [words_per_class, words_per_class]
    selected_indices = []
    for sample_index, label, n_words in sorted(
        sample.select("turn", "label", size("codes")).collect()
    ):
        if n_words <= word_budget[label]:
            word_budget[label] -= n_words
            selected_indices.append(sample_index)
    selected_df = broadcast(
        spark.createDataFrame(pa.table({"turn": np.array(selected_indices, np.int64)}))
    )
    train_table = (
        sample.join(selected_df, "turn", "left_semi").toArrow().sort_by("turn")
    )
    release_materialised(sample)
    codes = train_table["codes"].combine_chunks()
    return TextCnn.fit(
        codes.flatten().to_numpy(), list_lengths(codes), train_table["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full text. Null texts are scored as empty strings."""
    weights = corpus.configure_session(docs.sparkSession).sparkContext.broadcast(
        vars(classifier)
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: TextCnn(**weights.value).probabilities(*word_codes(chunk)),
            texts,
        )

    return docs.withColumn("score", score(make_valid_utf8(corpus.text())))


def language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the ``threshold``, in steps of 0.01, that minimises misclassifications for each ``lang`` with labels.

    A small penalty on the distance from the default keeps languages with few labels close to it.
    """
    step = col("step")
    penalty_per_step = 2 * _THRESHOLD_SHIFT_PENALTY / _THRESHOLD_STEPS
    labelled = skew_join_aggregate(
        scored.select(corpus.doc_id(), "lang", "score"), labels, "doc_id"
    )
    # Raising the threshold past a toxic document adds a false negative; past a clean one, it removes a false positive.
    error_deltas = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(F.sum(2 * col("label") - 1).alias("change"))
    threshold_grid = (
        error_deltas.select("lang")
        .distinct()
        .selectExpr("lang", f"explode(sequence(1, {_THRESHOLD_STEPS - 1}))", "0")
    )
    errors = zeroifnull(
        F.sum("change").over(
            preceding_frame(Window.partitionBy("lang").orderBy("step"))
        )
    )
    return (
        error_deltas.union(threshold_grid)
        .groupBy("lang", "step")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "cost",
            errors
            + penalty_per_step * F.abs(step - DEFAULT_THRESHOLD * _THRESHOLD_STEPS),
        )
        .filter(step.between(1, _THRESHOLD_STEPS - 1))
        .groupBy("lang")
        .agg(
            (F.min(struct("cost", "step"))["step"] / _THRESHOLD_STEPS).alias(
                "threshold"
            )
        )
    )


def flag_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, language ``threshold`` and ``flagged`` (score >= threshold).

    ``labels`` has the format returned by ``training_labels``. Seven eighths are available for training; the rest are
    held out to calibrate the thresholds. Null is treated as a separate language, and languages without labels use
    the default threshold. Rows with null or duplicate ids are scored normally. Nothing is flagged if there are no
    toxic labels.
    """
    is_calibration = pmod(xxhash64("doc_id", lit("calibration")), lit(8)) == 0
    classifier = fit_classifier(docs, labels.filter(~is_calibration))
    scored = materialise(
        score_toxicity(docs.select("doc_id", "lang", "text"), classifier).drop("text")
    )
    thresholds = materialise(
        language_thresholds(scored, labels.filter(is_calibration))
    ).toDF("language", "threshold")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scored.join(
        thresholds, col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )
