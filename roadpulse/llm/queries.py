"""Predefined reports over a data directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Each report applies one operator to a full table and summarises large outputs, such as texts and token ids, as digests.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from roadpulse.llm import (
    corpus,
    maxscore,
    mixing,
    proximity_graph,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
)
from roadpulse.llm.byte_bpe import ByteBpe
from roadpulse.llm.jaccard_join import JaccardJoin
from roadpulse.llm.labels import held_out, training_labels

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def get_reference_sql(report: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of a report with its default settings, or None if there is none."""
    sql_path = Path(__file__).with_name(f"{report.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        array_min("secrets.bits").alias("least_guess_bits"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    labels = training_labels(corpus.read(spark, data_dir, "labels"), "quality")
    scored = quality.score_quality(corpus.read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(), "score", "predicted", "strength")


def default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    return ByteBpe(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )


def token_digests() -> list[Column]:
    """Return columns for the number of ``tokens`` and the digests of their packed ids and decoded bytes."""
    return [
        expr("octet_length(tokens.packed) DIV 4").alias("n_tokens"),
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded bytes."""
    encoded = default_vocabulary(spark, tokenizer_dir).round_trip(
        corpus.read(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", *token_digests())


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 20
) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a digest of the remaining text."""
    deduplicated = substring_dedup.deduplicate_substrings(
        corpus.read(spark, data_dir, "documents"), window_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, ``predicted`` (default threshold) and ``flagged`` (per-language threshold)."""
    labels = training_labels(corpus.read(spark, data_dir, "labels"), "toxic")
    flagged = toxicity.flag_toxic(corpus.read(spark, data_dir, "documents"), labels)
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id", held_out(), "score", predicted, "threshold", "flagged"
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest document id."""
    return JaccardJoin(
        corpus.read(spark, data_dir, "documents"), shingle_words, threshold
    ).components()


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top k other vectors by quantised inner product for each ``vec_id`` divisible by ``query_every``."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return maxscore.top_inner_products(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def default_targets(mixer: mixing.Mixer) -> dict[mixing.Source, float]:
    """Return targets for a corpus-sized mixture, with source weights cycling through 1, 2, 3 and at most 3 epochs."""
    weights = dict(zip(mixer.sizes, cycle((1, 2, 3))))
    return mixing.capped_targets(
        mixer.sizes, weights, sum(mixer.sizes.values()), max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mixture samples from each document, with its source's size and target."""
    mixer = mixing.Mixer(corpus.read(spark, data_dir, "documents"))
    targets = default_targets(mixer)
    return mixer.usage(mixer.mix(targets), targets)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search a graph index of all vectors for the k nearest neighbours of each ``vec_id`` divisible by ``query_every``."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return proximity_graph.search_index(
        proximity_graph.build_index(embeddings),
        embeddings.filter(col("vec_id") % query_every == 0),
        k,
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned to if one shard were added."""
    records = corpus.read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(corpus.text()).cast("long") + 1).alias("size"),
        crc32(corpus.text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard(
        col("doc_id"), sharding.equal_weights(num_shards + 1)
    )
    return sharding.assign_shards(
        records, sharding.equal_weights(num_shards)
    ).withColumn("grown_shard", shard_after_resize)
