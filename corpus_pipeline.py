"""Corpus preparation pipeline: filter, deduplicate, redact, mix and tokenise raw documents.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
returns only the ``documents`` columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.llm import corpus, mixing, quality, queries, secret_scan
from roadpulse.llm.jaccard_join import JaccardJoin
from roadpulse.llm.labels import training_labels
from roadpulse.session import materialise, release_materialised


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on ``labels.quality``.

    Identical texts get the same prediction regardless of id. No rows are dropped unless both label classes exist.
    """
    labels = training_labels(corpus.read(spark, sf_dir, "labels"), "quality")
    return quality.filter_by_quality(docs.select(*corpus.DOCUMENT_COLUMNS), labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Blank texts are not deduplicated."""
    return JaccardJoin(
        docs.select(*corpus.DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    ).keep_one()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the total word count.

    A document appears once per epoch that samples it, with its original id and only the sampled words.
    Documents that are never sampled or contain no words are dropped.
    """
    mixer = mixing.Mixer(docs.select(*corpus.DOCUMENT_COLUMNS))
    return mixer.documents(mixer.mix(queries.default_targets(mixer)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed ``token_ids``, their digests and a round-trip decoding check for every input row."""
    encoded = queries.default_vocabulary(spark).round_trip(docs)
    ids = col("tokens.packed")
    round_trip = col("tokens.decoded") == corpus.text().cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        ids.alias("token_ids"),
        *queries.token_digests(),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialise(stage(spark, docs, sf_dir))
        release_materialised(docs)
        docs = result
    return docs
