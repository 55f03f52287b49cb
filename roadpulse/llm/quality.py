"""Document quality classifier based on Bradley-Terry ranking.

A document's ``strength`` is a learned function of its text, such that document A is preferred to B with probability
sigmoid(strength of A - strength of B). Documents below a quantile of the corpus's strengths are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    struct,
    xxhash64,
)

from roadpulse.llm import corpus
from roadpulse.llm.arrays import list_array
from roadpulse.llm.labels import balanced_sample
from roadpulse.llm.tasks import skew_join_aggregate
from roadpulse.llm.text_features import FEATURES, text_features
from roadpulse.llm.words import map_in_chunks
from roadpulse.operators.quantiles import compute_exact_quantiles, value_bin
from roadpulse.session import materialise, release_materialised

# Score of a document exactly at the cutoff. Assumes a cost of 3 for keeping a bad document and 7 for dropping a good one.
KEEP_THRESHOLD = 0.3

# Training runs in a single process, so its input is capped. Strengths and the cutoff are computed over all documents.
DOCUMENTS_PER_CLASS = 8_000
MAX_PAIRS = 32_000

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Additive strength model with one piecewise linear function per feature, defined by ``values`` at ``knots``."""

    knots: tuple[np.ndarray, ...] = ()
    values: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls, features: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> Ranker:
        """Minimise the logistic loss on winner-minus-loser feature differences using Newton's method."""
        if not len(winners):
            return cls()
        knots = tuple(
            np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in features.T
        )
        # Use one ramp basis function per knot interval so that the ridge penalty favours flat functions.
        ramps = [
            np.clip((column[:, None] - col_knots[:-1]) / np.diff(col_knots), 0, 1)
            for column, col_knots in zip(features.T, knots)
        ]
        basis = np.hstack(ramps)
        differences = basis[winners] - basis[losers]
        weights = np.zeros(basis.shape[1])
        ridge = _RIDGE_PENALTY * len(winners) / len(features)
        for _ in range(_NEWTON_STEPS):
            error_prob = np.exp(-np.logaddexp(0, differences @ weights))
            hessian = (
                differences.T * (error_prob * (1 - error_prob))
            ) @ differences + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, differences.T @ error_prob - ridge * weights
            )
            weights += step
            if np.abs(step).max(initial=0) < 1e-8:
                break
        weights_by_feature = np.split(
            weights, np.cumsum([ramp.shape[1] for ramp in ramps])[:-1]
        )
        return cls(
            knots,
            tuple(
                np.append(0, np.cumsum(increments)) for increments in weights_by_feature
            ),
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute strengths, rounded to six decimals to limit the distinct values an exact quantile has to sort."""
        return sum(
            map(np.interp, features.T, self.knots, self.values), np.zeros(len(features))
        ).round(6)


def with_strength(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed solely from the full text. It is 0 if the ranker had no training pairs."""

    @arrow_udf("double")
    def compute_strength(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            lambda chunk: ranker.strengths(text_features(chunk)), texts
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each filter on the column.
    return docs.withColumn(
        "strength", compute_strength.asNondeterministic()(corpus.text())
    )


def preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = DOCUMENTS_PER_CLASS,
    rounds: int = 4,
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0), using every sampled document in each round."""
    negative_ids, positive_ids = (
        np.array(ids, np.int64) for ids in balanced_sample(docs, labels, docs_per_class)
    )
    num_pairs = (
        rounds * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negative_ids, num_pairs))
    return docs.sparkSession.createDataFrame(
        pa.table({"winner": np.resize(positive_ids, num_pairs), "loser": losers})
    )


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on a deterministic sample of at most ``max_pairs`` (``winner``, ``loser``) pairs.

    A pair is used only if both ids exist in ``docs``. Documents are deduplicated by id.
    """
    spark = corpus.configure_session(docs.sparkSession)
    non_null_pairs = pairs.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    sample = (
        non_null_pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .collect()
    )
    pair_ids = np.array(sample, np.int64).reshape(-1, 2)
    sampled_ids = broadcast(
        spark.createDataFrame(pa.table({"doc_id": np.unique(pair_ids)}))
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = map_in_chunks(lambda chunk: text_features(chunk).ravel(), texts)
        return list_array(np.arange(len(texts) + 1) * len(FEATURES), values)

    sampled_docs = docs.select(corpus.doc_id(), "text").join(
        sampled_ids, "doc_id", "left_semi"
    )
    features_df = sampled_docs.select(
        "doc_id", extract_features(corpus.text()).alias("features")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = table["doc_id"].to_numpy()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return Ranker.fit(
        features,
        *np.searchsorted(doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]).T,
    )


def tuned_quantile(strengths_df: DataFrame, labels: DataFrame) -> float:
    """Return the corpus-wide cutoff quantile that minimises misclassification cost on the labelled documents.

    Ties resolve to the middle cutoff. Returns 0, which rejects nothing, unless both classes are present.
    """
    labelled = skew_join_aggregate(
        strengths_df.select(corpus.doc_id(), "strength"), labels, "doc_id", "left"
    )
    count_exprs = (count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
    # Bin width grows with strength, so only a few hundred bins are collected.
    bins = sorted(labelled.groupBy(value_bin("strength")).agg(*count_exprs).collect())
    cum_total, cum_positives, cum_negatives = np.cumsum(
        [(0, 0, 0), *(row[1:] for row in bins)], axis=0
    ).T
    if not cum_positives[-1] or not cum_negatives[-1]:
        return 0.0
    costs = (
        (1 - KEEP_THRESHOLD) * cum_positives
        + KEEP_THRESHOLD * (cum_negatives[-1] - cum_negatives)
    )[:-1]
    best_indices = np.flatnonzero(costs <= costs.min() + 1e-9)
    # Subtract half a rank to place the cutoff midway between the last rejected and first accepted documents.
    return max(
        0.0,
        float(cum_total[best_indices[len(best_indices) // 2]] - 0.5)
        / float(cum_total[-1] - 1),
    )


def strength_quantile(strengths_df: DataFrame, quantile: float) -> float:
    """Return the exact quantile of all strengths, or 0 if there are none."""
    single_group_df = strengths_df.select(lit(0).alias("corpus"), "strength")
    rows = compute_exact_quantiles(
        single_group_df, ["corpus"], col("strength"), {"cut": quantile}
    ).collect()
    return rows[0].cut if rows else 0.0


def prediction_columns(cutoff: float) -> dict[str, Column]:
    """Return the ``score`` (0 to 1, increasing with ``strength``) and ``predicted`` (1 at or above the cutoff) columns."""
    score = KEEP_THRESHOLD / (
        KEEP_THRESHOLD
        + (1 - KEEP_THRESHOLD)
        * exp(least(cutoff - col("strength"), lit(math.log(1e300))))
    )
    return {"score": score, "predicted": (score >= KEEP_THRESHOLD).cast("int")}


def _fit_ranker_and_threshold(
    docs: DataFrame, labels: DataFrame, quantile: float | None
) -> tuple[Ranker, DataFrame, float]:
    ranker = fit_ranker(docs, preference_pairs(docs, labels))
    strengths_df = materialise(
        with_strength(docs.select("doc_id", "text"), ranker).drop("text")
    )
    return (
        ranker,
        strengths_df,
        strength_quantile(
            strengths_df,
            tuned_quantile(strengths_df, labels) if quantile is None else quantile,
        ),
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Train on ``training_labels`` output and return each row's ``doc_id``, ``strength``, ``score`` and ``predicted``.

    The cutoff is the given quantile of all strengths; by default it is tuned on the labels. Null text is scored as
    empty text, identical texts get identical scores, and rows with null or duplicate ids are scored like any other.
    """
    _, strengths_df, cutoff = _fit_ranker_and_threshold(docs, labels, quantile)
    return strengths_df.withColumns(prediction_columns(cutoff))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Return the documents that ``score_quality`` accepts, with all their columns. No text is shuffled."""
    ranker, strengths_df, cutoff = _fit_ranker_and_threshold(docs, labels, quantile)
    release_materialised(strengths_df)
    scored_docs = with_strength(docs.select("text", struct("*").alias("row")), ranker)
    return scored_docs.filter(prediction_columns(cutoff)["predicted"] == 1).select(
        "row.*"
    )
