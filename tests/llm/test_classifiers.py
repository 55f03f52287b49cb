"""The junk texts and the insults in this file are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadpulse.llm import quality, queries, toxicity
from roadpulse.llm.labels import training_labels
from roadpulse.llm.text_cnn import TextCnn, word_codes
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

INSULTS = ("grumblewit", "snarfhead", "dullard")


def make_training_labels(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, mark int")
    return training_labels(labels_df.withColumn("label", lit("extra")), "mark")


def make_low_quality_text(rng, text):
    words = split_words(text)
    return rng.choice(
        [text.upper(), "### ".join(words), " ".join([words[0]] * 80), " | ".join(words)]
    )


def make_toxic_text(rng, text):
    words = split_words(text)
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def compute_accuracy(scored_rows, labels, prediction_col):
    held_out_rows = [
        row
        for row in scored_rows
        if row.doc_id in labels and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    return np.mean([row[prediction_col] == labels[row.doc_id] for row in held_out_rows])


def assert_every_row_is_scored(scored_rows, input_rows):
    assert sort_rows([row.doc_id] for row in scored_rows) == sort_rows(
        row[:1] for row in input_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert score_by_id[1000] == score_by_id[1001]


def test_training_labels_exclude_invalid_conflicting_and_held_out_rows(spark):
    rows = [
        *((i, i % 2) for i in range(50)),
        (1, 1),
        (3, 0),
        (None, 1),
        (60, None),
        (61, 7),
    ]
    expected = [
        (i, i % 2) for i in range(50) if zlib.crc32(str(i).encode()) % 5 and i != 3
    ]
    assert sort_rows(make_training_labels(spark, rows).collect()) == sort_rows(expected)


def test_ranker_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (500, 2))
    true_strengths = 3 * features[:, 0] - 4 * features[:, 1] ** 2
    a, b = rng.integers(500, size=(2, 8000))
    a_wins = rng.random(8000) < 1 / (1 + np.exp(true_strengths[b] - true_strengths[a]))
    ranker = quality.Ranker.fit(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    assert np.std(ranker.strengths(features) - true_strengths) < 0.25


def test_rejects_low_quality_text_and_respects_quantile(spark):
    rng = random.Random(0)
    labels = {i: int(rng.random() < 0.8) for i in range(500)}
    texts = {i: generate_text(rng, rng.randint(40, 300)) for i in labels}
    rows = [
        *(
            (i, text if labels[i] else make_low_quality_text(rng, text))
            for i, text in texts.items()
        ),
        *make_edge_case_rows(1000),
    ]
    docs = documents(spark, rows)
    labels_df = make_training_labels(spark, list(labels.items()))
    scored_rows = quality.score_quality(docs, labels_df).collect()
    assert_every_row_is_scored(scored_rows, rows)
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    assert compute_accuracy(scored_rows, labels, "predicted") >= 0.97

    filtered_df = quality.filter_by_quality(docs, labels_df, quantile=0.5)
    median = np.median([row.strength for row in scored_rows])
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        r[:1] for r in scored_rows if r.strength >= median
    )


def test_cnn_gradients_match_finite_differences():
    codes, counts = word_codes(
        pa.array(["a dullard came by", "what a fine day it is", "", "such a dullard"])
    )
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    model = TextCnn(
        *(
            weights.astype(float)
            for weights in vars(TextCnn.fit(codes, counts, labels, steps=1)).values()
        )
    )
    model.table[1:] += rng.normal(0, 0.5, model.table[1:].shape)

    def estimate_directional_derivative(weights, direction):
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights += step * direction
            losses.append(
                -np.log(np.abs(1 - labels - model.probabilities(codes, counts))).sum()
            )
        return (losses[0] - losses[1]) / 2e-3

    dense_gradients, row_indices, row_gradients = model.gradients(codes, counts, labels)
    embedding_gradient = np.zeros_like(model.table)
    embedding_gradient[row_indices] = row_gradients
    for weights, gradient in zip(
        vars(model).values(), (embedding_gradient, *dense_gradients)
    ):
        norm = np.linalg.norm(gradient)
        assert estimate_directional_derivative(
            weights, gradient / norm
        ) == pytest.approx(norm, rel=0.01)


def test_flags_insults_regardless_of_position_and_text_length(spark):
    rng = random.Random(0)
    labels = {i: int(rng.random() < 0.2) for i in range(600)}
    texts = {i: generate_text(rng, rng.randint(20, 300)) for i in labels}
    rows = [
        (
            i,
            make_toxic_text(rng, text) if labels[i] else text,
            None,
            rng.choice(["en", "de", None]),
        )
        for i, text in texts.items()
    ]
    rows += [
        *make_edge_case_rows(1000),
        (2000, generate_text(rng, 50_000) + " “Dullard”!"),
    ]
    scored_rows = toxicity.flag_toxic(
        documents(spark, rows), make_training_labels(spark, list(labels.items()))
    ).collect()
    assert_every_row_is_scored(scored_rows, rows)
    assert compute_accuracy(scored_rows, labels, "flagged") >= 0.97
    assert [
        row.doc_id for row in scored_rows if row.flagged and row.doc_id not in labels
    ] == [2000]


def test_thresholds_are_tuned_per_language_from_labels(spark):
    cases = [
        ("shy", 0.25, 1),
        ("shy", 0.1, 0),
        (None, 1.0, 1),
        (None, 0.705, 0),
    ] * 30 + [("rare", 0.05, 1)]
    scored_df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)],
        ["doc_id", "lang", "score", "label"],
    )
    thresholds_df = toxicity.language_thresholds(
        scored_df, scored_df.select("doc_id", "label")
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.25, None: 0.71, "rare": 0.5}


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_no_rows_are_rejected_or_flagged_without_labels(spark, rows):
    docs = documents(spark, rows)
    empty_labels_df = make_training_labels(spark, [])
    assert [
        row.predicted for row in quality.score_quality(docs, empty_labels_df).collect()
    ] == [1] * len(rows)
    assert [
        row.flagged for row in toxicity.flag_toxic(docs, empty_labels_df).collect()
    ] == [False] * len(rows)


@pytest.mark.parametrize(
    "report, column",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, report, column):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", column)
        .collect()
    )
    scored_rows = report(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert compute_accuracy(scored_rows, labels, "predicted") >= 0.95
