"""Exact top-k inner product search, using the MaxScore strategy of Turtle and Flood (1995).

Each dimension is a term, whose postings are the weights of a shard's rows in that dimension. Query terms are ranked
by their maximum score contribution. The lowest-ranked terms, which together cannot put a row in the top k, are
non-essential. Essential postings are scanned in full; the rest are probed only for rows that can still reach the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    transform,
)

from roadpulse.llm import vectors

ROWS_PER_SHARD = 16384
QUERIES_PER_BLOCK = 2048

# Maximum fraction of the threshold that non-essential terms may contribute. Any value up to 1 is exact, but a probe
# costs more than a sequential read, and with dense vectors a value of 1 leaves half of all rows to be probed.
_NON_ESSENTIAL_SHARE = 0.5
_TERMS_PER_PROBE = 4


def quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Quantise each component x to floor(scale * x), dropping invalid vectors and deduplicating by id."""
    quantised = transform(
        "embedding", lambda x: floor(least(greatest(x * scale, lit(-4e9)), lit(4e9)))
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    finite_vectors = vectors.filter_finite_vectors(df).withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    return vectors.deduplicate_by_id(
        finite_vectors.withColumn("embedding", quantised).filter(squared_norm < 9e18)
    )


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64.0,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top k by quantised inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and a query's own id is excluded. If there are fewer than k candidates, all
    are returned. Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is so
    large that scores could overflow 64 bits. Shorter vectors are zero-padded. For duplicate ids, the greatest vector
    is kept.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = query_block["query_id"].to_numpy()
        weights = vectors.to_padded_matrix(shard["embedding"])
        query_matrix = vectors.to_padded_matrix(query_block["query"], weights.shape[1])[
            :, : weights.shape[1]
        ]
        index = Postings(
            weights,
            reach=float((np.abs(query_matrix) @ np.abs(weights).max(axis=0)).max()),
        )
        # Fetch k + 1 results so that k remain after removing a self-match.
        top_rows, scores = map(
            np.array, zip(*(index.top(query, k + 1) for query in query_matrix))
        )
        is_not_self = vec_ids[top_rows] != query_ids[:, None]
        columns = (
            np.broadcast_to(query_ids[:, None], top_rows.shape),
            vec_ids[top_rows],
            scores,
        )
        return pa.table(
            [column[is_not_self] for column in columns], ["query_id", "vec_id", "score"]
        )

    candidates = quantise_vectors(embeddings, float(scale))
    num_shards = vectors.partition_count(candidates, rows_per_shard)
    sharded = candidates.withColumn("shard", vectors.hash_partition_id(num_shards))
    shard_results = vectors.search_shards(
        sharded,
        num_shards,
        quantise_vectors(queries, float(scale)),
        queries_per_block,
        search_shard,
        "long",
    )
    return vectors.merge_top_k(shard_results, k, desc("score"))


class Postings:
    """An inverted index over one shard.

    ``reach`` is an upper bound on the magnitude of any partial score, used to select the cheapest exact dtype.
    """

    def __init__(self, weights: np.ndarray, reach: float) -> None:
        self._type = (
            np.float32 if reach < 2**23 else np.float64 if reach < 2**52 else object
        )
        self._postings = np.ascontiguousarray(
            weights.T.astype(np.int64).astype(self._type)
        )
        self._highest, self._lowest = self._postings.max(axis=1), self._postings.min(
            axis=1
        )
        self.postings_read = 0

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top k rows, breaking ties by the lower index."""
        query = query.astype(np.int64).astype(self._type)
        k = min(k, self._postings.shape[1])
        upper_bounds = np.maximum(
            np.maximum(query * self._highest, query * self._lowest), 0
        )
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms])]
        # ``max_remaining[i]`` is the maximum total contribution of ``terms[i:]``.
        max_remaining = np.append(
            np.cumsum(upper_bounds[terms][::-1])[::-1], upper_bounds[:1] * 0
        )

        # Seed the threshold by fully scoring the rows that rank best on the highest-impact terms.
        num_seed_terms = len(terms) // 3
        scores = self._traverse(query, terms[:num_seed_terms])
        threshold = self._threshold(query, terms[num_seed_terms:], scores, k)
        num_essential = max(
            num_seed_terms,
            np.count_nonzero(max_remaining[:-1] >= _NON_ESSENTIAL_SHARE * threshold),
        )
        scores += self._traverse(query, terms[num_seed_terms:num_essential])
        threshold = max(
            threshold, self._threshold(query, terms[num_essential:], scores, k)
        )

        # Keep rows whose upper bound equals the threshold, since they may win the tie-break.
        rows = np.flatnonzero(scores >= threshold - max_remaining[num_essential])
        scores = scores[rows]
        for start in range(num_essential, len(terms), _TERMS_PER_PROBE):
            probe_terms = terms[start : start + _TERMS_PER_PROBE]
            scores += self._probe(query, probe_terms, rows)
            is_competitive = (
                scores >= threshold - max_remaining[start + len(probe_terms)]
            )
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order].astype(np.int64)

    def _traverse(self, query: np.ndarray, terms: np.ndarray) -> np.ndarray:
        self.postings_read += len(terms) * self._postings.shape[1]
        return query[terms] @ self._postings[terms]

    def _probe(
        self, query: np.ndarray, terms: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        self.postings_read += len(terms) * len(rows)
        return query[terms] @ self._postings[terms[:, None], rows]

    def _threshold(
        self, query: np.ndarray, remaining_terms: np.ndarray, scores: np.ndarray, k: int
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the rows with the best partial scores."""
        num_candidates = min(4 * k, len(scores))
        top_rows = np.argpartition(scores, -num_candidates)[-num_candidates:]
        return np.sort(
            scores[top_rows] + self._probe(query, remaining_terms, top_rows)
        )[-k]
