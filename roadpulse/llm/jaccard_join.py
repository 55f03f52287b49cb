"""An exact Jaccard self-join over word shingles, using vertical partitioning.

Shingles are ordered globally by ascending document frequency, and the ordering is partitioned into fragments. The
overlap of two documents is computed per fragment, and the partial overlaps are summed per pair. This follows Rong
et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).

Prefix filtering prunes pairs that cannot reach the threshold: the first common shingle must appear early enough in
both sets to allow the required overlap. Nothing is capped or sampled. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm import corpus
from roadpulse.llm.arrays import lengths_to_offsets, list_array, run_start_mask
from roadpulse.llm.crowds import number_hot_key_rows
from roadpulse.llm.parcels import (
    BLOCK_BYTES,
    FAN_OUT,
    PARCEL_SCHEMA,
    BucketRouter,
    bucket_count,
)
from roadpulse.llm.tasks import group_into_balanced_tasks, skew_join_aggregate
from roadpulse.llm.words import Words, ngram_hashes
from roadpulse.operators.graphs import connected_components
from roadpulse.session import materialise

# The document frequencies at which fragments start. Shingles in only one document cannot contribute to an overlap.
FRAGMENT_PIVOTS = (2, 4, 16, 256, 65536)
POSTINGS_PER_LANE = 1024

_COUNT_DTYPE = np.dtype(
    [("bucket", "<u4"), ("fingerprint", "<u4"), ("origin", "<u4"), ("documents", "<u4")]
)
_ORDERED_SHINGLES_SCHEMA = "doc_id long, content long, size long, digest binary, shared array<long>, cuts array<int>"


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words has one shingle. Null and blank texts have none, and never match. Every row is included, so duplicate rows
    match each other. Ids are only labels, and null ids are ignored when choosing a component's id.

    Identical shingle sets are deduplicated into one set, whose ``set_id`` is valid for the lifetime of this object.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
        postings_per_lane: int = POSTINGS_PER_LANE,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
            )
        corpus.configure_session(docs.sparkSession)
        self._docs = docs
        self._postings_per_lane = postings_per_lane
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        router = BucketRouter(
            bucket_count(corpus.total_text_bytes(docs), block_bytes),
            (_COUNT_DTYPE,),
            fan_out,
        )
        ordered = _order_shingles_by_frequency(
            _group_into_blocks(docs, router.buckets, block_bytes),
            shingle_words,
            self._threshold,
            router,
        )
        ordered = materialise(
            ordered.withColumn("set_id", monotonically_increasing_id())
        )

        canonical_ids = ordered.groupBy("digest").agg(F.min("set_id").alias("first"))
        self._members = materialise(
            skew_join_aggregate(ordered, canonical_ids, "digest", "left").select(
                "doc_id",
                "content",
                col("size").alias("n_shingles"),
                coalesce("first", "set_id").alias("set_id"),
            )
        )
        self._sets = ordered.filter(F.size("shared") > 0).select(
            "set_id", "size", "shared", "cuts"
        )
        self._postings = materialise(
            self._prefixes(canonical_ids.select(col("first").alias("set_id")))
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` for each input row."""
        return self._members.drop("content")

    def links(self) -> DataFrame:
        """Return every matching pair of sets ``a`` < ``b``, with its ``overlap`` and ``jaccard`` similarity."""
        return self._verified(
            self._candidates(self._postings.withColumn("group", col("set_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows that it matches."""
        member_counts = self._members.groupBy("set_id").count()
        symmetric_links = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (own, set_id)"
        )
        neighbour_counts = symmetric_links.join(member_counts, "set_id").select(
            "own", "count"
        )
        totals = (
            member_counts.union(neighbour_counts)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return skew_join_aggregate(self._members, totals, "set_id").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component.
        """
        grouped = self._grouped_members()
        aggregates = (
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
        )
        component_stats = grouped.groupBy("group").agg(*aggregates)
        return skew_join_aggregate(grouped, component_stats, "group").select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def keep_one(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id in each connected component."""
        key = corpus.row_key(col("content"))
        canonical_keys = (
            self._grouped_members().groupBy("group").agg(F.min(key).alias("row_key"))
        )
        return (
            corpus.deduplicate_by_row_key(self._docs, corpus.row_key())
            .join(canonical_keys, "row_key", "left_semi")
            .select("row.*")
        )

    def _grouped_members(self) -> DataFrame:
        """Add each member's connected component as ``group``, avoiding an all-pairs comparison of near-duplicates.

        The first pass compares each set with one representative per prefix shingle, which connects most of a
        near-duplicate cluster. The second pass verifies only the candidate pairs that are not yet connected.
        """
        initial_groups = _find_connected_groups(self._verified(self._stars()))
        postings = _relabel_groups(
            self._postings.withColumn("group", col("set_id")), initial_groups
        )
        links = self._verified(self._candidates(postings)).select("a", "b")
        return _relabel_groups(
            self._members.withColumn("group", col("set_id")),
            _find_connected_groups(links.union(initial_groups)),
        )

    def _prefixes(self, distinct_sets: DataFrame) -> DataFrame:
        """Build the prefix index: one posting per ``shingle`` that could be the first a set shares with a match.

        ``rest`` is the number of shingles from that position onwards, an upper bound on the overlap.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = expr(
            f"({numerator} * size + {denominator - 1}) DIV {denominator}"
        )
        prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
        return (
            self._sets.select(
                "set_id", "size", F.size("shared").alias("rest"), prefix.alias("prefix")
            )
            .join(distinct_sets, "set_id", "left_semi")
            .select(
                "set_id",
                "size",
                "rest",
                posexplode("prefix").alias("skipped", "shingle"),
            )
            .selectExpr("shingle", "set_id", "size", "bigint(rest - skipped) AS rest")
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def _may_link(self) -> Column:
        """Return the positional filter: whether a posting and an ``other`` of its shingle can reach the threshold."""
        return self._enough(least("rest", "other.rest"), col("size"), col("other.size"))

    def _stars(self) -> DataFrame:
        ranking_key = struct(
            (col("rest") / col("size")).alias("share"), "set_id", "size", "rest"
        )
        representatives = self._postings.groupBy("shingle").agg(
            F.max(ranking_key).alias("other")
        )
        pairs = skew_join_aggregate(self._postings, representatives, "shingle")
        return pairs.filter(self._may_link() & expr("set_id != other.set_id"))

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Pair each posting with every ``other`` posting of its shingle in a different ``group`` that could match.

        Postings in a shingle's largest group are never joined to each other, and frequent shingles are salted by
        ``lane``. The smaller set of a matching pair must have enough remaining shingles to match a set of its own
        size, so postings that do not are filtered from that side of the join.
        """
        shingle_stats = (
            postings.groupBy("shingle", "group")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "group")).alias("largest"),
                F.sum("count").alias("total"),
            )
            .filter("largest.count < total")
        )
        multi_group_postings = skew_join_aggregate(
            postings, shingle_stats, "shingle"
        ).withColumns(
            {
                "home": expr("group = largest.group"),
                "lanes": ceil(col("total") / self._postings_per_lane),
            }
        )
        larger = multi_group_postings.withColumns(
            {
                "lane": pmod(xxhash64("set_id"), "lanes"),
                "home": explode(
                    when(col("home"), lit([False])).otherwise(lit([False, True]))
                ),
            }
        )
        smaller = multi_group_postings.filter(
            self._enough(col("rest"), col("size"), col("size"))
        ).select(
            "shingle",
            "home",
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
            struct("size", "set_id", "rest", "group").alias("other"),
        )
        is_ordered_pair = expr(
            "other.size < size OR other.size = size AND other.set_id < set_id"
        )
        pairs = larger.join(smaller, ["shingle", "lane", "home"])
        return pairs.filter(
            self._may_link() & is_ordered_pair & expr("group != other.group")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold. Overlaps are computed per fragment, then summed."""
        id_columns = ("set_id", "other.set_id")
        pairs = materialise(
            candidates.select(
                least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
            ).distinct()
        )
        fragment = explode(sequence(lit(0), lit(len(FRAGMENT_PIVOTS) - 1)))
        segment_expr = (
            "slice(shared, cuts[fragment] + 1, cuts[fragment + 1] - cuts[fragment])"
        )
        segments = self._sets.withColumn("fragment", fragment).selectExpr(
            "set_id", "fragment", "size", segment_expr
        )
        overlap = col("overlap")
        sizes = (col("size_a"), col("size_b"))
        return (
            pairs.withColumn("fragment", fragment)
            .join(
                segments.toDF("a", "fragment", "size_a", "segment_a"), ["a", "fragment"]
            )
            .join(
                segments.toDF("b", "fragment", "size_b", "segment_b"), ["b", "fragment"]
            )
            .groupBy("a", "b", *sizes)
            .agg(
                F.sum(F.size(array_intersect("segment_a", "segment_b"))).alias(
                    "overlap"
                )
            )
            .filter(self._enough(overlap, *sizes))
            .select(
                "a",
                "b",
                overlap,
                (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard"),
            )
        )


def _find_connected_groups(links: DataFrame) -> DataFrame:
    """Map each linked set id (``group``) to the smallest set id in its connected component (``merged``)."""
    components = connected_components(
        links.select(array("a").alias("a"), array("b").alias("b"))
    )
    return components.selectExpr("node[0] AS group", "component[0] AS merged")


def _relabel_groups(df: DataFrame, group_mapping: DataFrame) -> DataFrame:
    return (
        df.join(group_mapping, "group", "left")
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )


def _group_into_blocks(
    docs: DataFrame, num_blocks: int, block_bytes: int
) -> GroupedData:
    """Hash-partition the texts into blocks of similar size. Duplicates are spread out even if they share an id."""
    texts = docs.select(
        corpus.doc_id(),
        corpus.row_key()["content"].alias("content"),
        corpus.text().alias("text"),
    )
    key = struct("doc_id", "content")
    texts = number_hot_key_rows(
        texts, key, block_bytes, corpus.row_bytes(), narrow_part=col("doc_id")
    )
    block_id = pmod(xxhash64("doc_id", "content", "copy"), lit(num_blocks))
    return group_into_balanced_tasks(
        texts.withColumn("address", block_id).drop("copy"), "address", num_blocks
    )


def _order_shingles_by_frequency(
    blocks: GroupedData, n: int, threshold: Fraction, router: BucketRouter
) -> DataFrame:
    """Return the ``size`` and ``digest`` of each row's shingle set, and its ``shared`` shingles in global order.

    Each block pre-aggregates its counts and sends one record per shingle to that shingle's bucket, so frequent
    shingles do not become hot keys. The bucket returns the global count only if it exceeds the block's count.
    ``cuts`` holds the fragment boundaries. ``shared`` is left empty if it is too short to reach the threshold, or
    if the block has already emitted an identical set.
    """

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _count_keys(_shingle_sets(block, n)[0], router), return_counts=True
        )
        block_id = block["address"][0].as_py()
        return router.pack(
            _COUNT_DTYPE,
            block_id,
            bucket=keys >> 32,
            fingerprint=keys,
            origin=block_id,
            documents=counts,
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        partial_counts = router.unpack(_COUNT_DTYPE, messages)
        bucket = messages["address"][0].as_py()
        shingle_indices = np.unique(partial_counts["fingerprint"], return_inverse=True)[
            1
        ]
        totals = np.minimum(
            np.bincount(shingle_indices, partial_counts["documents"]), 2**32 - 1
        )[shingle_indices]
        needs_update = totals > partial_counts["documents"]
        reply_fields = {
            "bucket": partial_counts["origin"][needs_update],
            "fingerprint": partial_counts["fingerprint"][needs_update],
        }
        return router.pack(
            _COUNT_DTYPE,
            bucket,
            **reply_fields,
            origin=bucket,
            documents=totals[needs_update],
        )

    def sort_shingles(block: pa.Table, messages: pa.Table) -> pa.Table:
        hashes, bounds = _shingle_sets(block, n)
        keys, shingle_indices, counts = np.unique(
            _count_keys(hashes, router), return_inverse=True, return_counts=True
        )
        totals = router.unpack(_COUNT_DTYPE, messages)
        updated_keys = totals["origin"].astype(np.uint64) << 32 | totals["fingerprint"]
        counts[np.searchsorted(keys, updated_keys)] = totals["documents"]
        ranks = _frequency_to_base_rank(counts)[shingle_indices] | (hashes >> 8).view(
            np.int64
        )
        summary_columns = _summarise_shingle_sets(ranks, bounds, threshold)
        return pa.table(
            {"doc_id": block["doc_id"], "content": block["content"], **summary_columns}
        )

    global_counts = router.deliver(
        blocks.applyInArrow(emit_partial_counts, PARCEL_SCHEMA)
    ).applyInArrow(merge_counts, PARCEL_SCHEMA)
    return blocks.cogroup(router.deliver(global_counts)).applyInArrow(
        sort_shingles, _ORDERED_SHINGLES_SCHEMA
    )


def _shingle_sets(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, with the offsets of each text."""
    words = Words.of(pc.ascii_lower(block["text"].combine_chunks()))
    # Pad short texts to n words so that the whole text forms one shingle.
    pad_lengths = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    hashes, counts = ngram_hashes(
        padded, lengths_to_offsets(words.counts + pad_lengths), n
    )
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[bounds]


def _count_keys(hashes: np.ndarray, router: BucketRouter) -> np.ndarray:
    """Pack each shingle's bucket and fingerprint into a key. Collisions merge counts, which only affects ordering."""
    return router.bucket_of(hashes) << 32 | hashes & 0xFFFFFFFF


def _frequency_to_base_rank(doc_frequencies: np.ndarray) -> np.ndarray:
    """Map document frequencies to base ranks in the global order, on a log scale with three bins per doubling."""
    return (3 * np.log2(doc_frequencies) + 1e-9).astype(np.int64) << 56


def _summarise_shingle_sets(
    ranks: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    pivots = _frequency_to_base_rank(np.array(FRAGMENT_PIVOTS))
    digests = []
    shared_sets = []
    fragment_bounds = []
    seen = set()
    for doc_ranks in np.split(ranks, bounds[1:-1]):
        doc_ranks.sort()
        digest = (
            hashlib.blake2b(doc_ranks, digest_size=16).digest()
            if len(doc_ranks)
            else None
        )
        shared = doc_ranks[doc_ranks.searchsorted(pivots[0]) :]
        if digest in seen or len(shared) < math.ceil(threshold * len(doc_ranks)):
            shared = shared[:0]
        seen.add(digest)
        digests.append(digest)
        shared_sets.append(shared)
        fragment_bounds.append([*shared.searchsorted(pivots), len(shared)])
    return {
        "size": pa.array(np.diff(bounds)),
        "digest": pa.array(digests, pa.binary()),
        "shared": list_array(
            lengths_to_offsets([len(shared) for shared in shared_sets]),
            np.concatenate(shared_sets),
        ),
        "cuts": pa.array(fragment_bounds, pa.list_(pa.int32())),
    }
