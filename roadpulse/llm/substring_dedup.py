"""Substring deduplication by compacting the De Bruijn graph of a corpus.

Each word k-gram is an edge from its first k - 1 words to its last k - 1 words, so a document is a walk in the graph.

1. Group edges by fingerprint. Link each occurrence after the first to the position of an earlier one, its source.
2. Compact paths. A node is interior if the walk enters and leaves it by duplicate edges whose sources are also
   consecutive. A join on the nodes removes all interior nodes, leaving the two endpoints of each path.
3. Verify the words of each path against its source. A mismatch indicates a fingerprint collision, and the affected
   edges are rematched by their words. Fingerprints can therefore be short without changing the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm import corpus
from roadpulse.llm.arrays import mix, run_start_mask, concat_ranges
from roadpulse.llm.parcels import (
    BLOCK_BYTES,
    FAN_OUT,
    PARCEL_SCHEMA,
    BucketRouter,
    bucket_count,
)
from roadpulse.llm.tasks import buffered_arrow_udf, skew_join_aggregate, read_ahead
from roadpulse.llm.words import Words, ngram_hashes, text_chunks
from roadpulse.session import materialise, materialise_and_measure, release_materialised

_OCCURRENCE_DTYPE = np.dtype(
    [("bucket", "<u4"), ("fingerprint", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)

# Bit i of ``mask`` is set if the edge at word 64 * tile + i also occurs in ``source_id``, offset by ``shift`` words.
_TILE_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        ("shift", "<i4"),
        ("tile", "<i4"),
        ("mask", "<i8"),
    ]
)
_TILE_SCHEMA = "doc_id long, source_id long, shift int, tile int, mask long"
_ALIGNMENT_COLUMNS = ["doc_id", "source_id", "shift"]
_SPAN_COLUMNS = ["doc_id", "start", "length"]
_SOURCE_SPAN_COLUMNS = ["source_id", "source_start", "length"]
_SPANS_PER_ROW = 4096


def deduplicate_substrings(
    docs: DataFrame, window_words: int = 50, **tuning_options: int
) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and ``kept_text`` for each input row.

    A word is removed if a window covering it also occurs earlier: in a smaller ``doc_id``, or earlier in the same one.
    Windows are compared on the original input. Remaining words are joined by single spaces. Null and empty texts have
    no words. Rows that share an id each get a result and neither precedes the other, so duplicate rows do not remove
    each other's text. Rows with a null id are excluded from matching, both as duplicates and as sources.
    ``tuning_options`` are passed to ``find_duplicate_spans``.
    """
    span_struct = struct(
        "start", (col("start") + col("length")).alias("end"), "variant"
    )
    spans = (
        find_duplicate_spans(docs, window_words, **tuning_options)
        .groupBy("doc_id")
        .agg(collect_set(span_struct).alias("spans"))
    )
    null_id_docs = docs.filter(corpus.doc_id().isNull()).select(
        corpus.doc_id(), corpus.text().alias("text")
    )
    docs_with_spans = skew_join_aggregate(
        _select_texts_with_id(docs), spans.hint("shuffle_hash"), "doc_id", "left"
    )
    variant_spans = F.filter(
        sort_array("spans"), lambda span: span["variant"] == col("variant")
    )

    @buffered_arrow_udf(
        "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"
    )
    def remove_duplicates(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        n_words, n_removed, removed, kept_texts = zip(
            *map(
                _remove_spans,
                texts.cast(pa.binary()).to_pylist(),
                span_lists.to_pylist(),
            )
        )
        columns = {
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(
                removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            ),
            "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Explode a single-element array to stop Spark from recomputing the text hash for each span.
    return (
        docs_with_spans.unionByName(null_id_docs, allowMissingColumns=True)
        .withColumn("variant", explode(array(xxhash64("text"))))
        .select("doc_id", remove_duplicates("text", variant_spans).alias("result"))
        .select("doc_id", "result.*")
    )


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fingerprint_bits: int = 40,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return verified duplicate spans and their sources.

    The ``length`` words at (``doc_id``, ``start``) also occur at (``source_id``, ``source_start``). Spans may overlap,
    and together cover exactly the duplicate windows. ``variant`` is a hash of the document text that distinguishes
    rows with the same id. The last three arguments only affect performance.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    corpus.configure_session(docs.sparkSession)
    texts = _select_texts_with_id(docs)
    router = BucketRouter(
        bucket_count(corpus.total_text_bytes(texts), block_bytes),
        (_OCCURRENCE_DTYPE, _TILE_DTYPE),
        fan_out,
    )
    edges = materialise(
        _find_duplicate_edges(
            texts, window_words, router, block_bytes, fingerprint_bits
        )
    )
    paths = materialise(_compact_paths(edges, window_words))
    digests = _span_digests(
        texts, paths.select(_SPAN_COLUMNS).union(paths.select(_SOURCE_SPAN_COLUMNS))
    )
    source_digests = (
        digests.select(*_SPAN_COLUMNS, "digest")
        .distinct()
        .toDF(*_SOURCE_SPAN_COLUMNS, "digest")
    )
    checked_paths, mismatch_count = materialise_and_measure(
        paths.join(digests, _SPAN_COLUMNS)
        .join(
            source_digests.withColumn("verified", lit(True)),
            [*_SOURCE_SPAN_COLUMNS, "digest"],
            "left",
        )
        .drop("digest"),
        count_if(col("verified").isNull()),
    )
    release_materialised(edges, paths, digests)
    spans = checked_paths.filter("verified").drop("verified")
    if mismatch_count:
        spans = spans.unionByName(
            _match_by_words(
                texts, checked_paths.filter(col("verified").isNull()), window_words
            )
        )
    return spans.select(*_SPAN_COLUMNS, "source_id", "source_start", "variant")


def _select_texts_with_id(docs: DataFrame) -> DataFrame:
    return docs.filter(corpus.doc_id().isNotNull()).select(
        corpus.doc_id(), corpus.text().alias("text")
    )


def _find_duplicate_edges(
    texts: DataFrame,
    k: int,
    router: BucketRouter,
    block_bytes: int,
    fingerprint_bits: int,
) -> DataFrame:
    """Return bitmask tiles marking every occurrence of an edge after the first."""

    def emit_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_consecutive_duplicates, read_ahead(batches)):
            for chunk in text_chunks(batch["text"], block_bytes):
                yield from _build_block_parcels(
                    batch[chunk], k, router, fingerprint_bits
                ).to_batches()

    def match_fingerprints(parcels: pa.Table) -> pa.Table:
        occurrences = router.unpack(_OCCURRENCE_DTYPE, parcels)
        order = np.argsort(
            fingerprints := np.ascontiguousarray(occurrences["fingerprint"])
        )
        is_first = run_start_mask(fingerprints[order])
        matches = occurrences[order[~(is_first & np.roll(is_first, -1))]]
        matches = matches[
            np.lexsort([matches[name] for name in ("start", "doc_id", "fingerprint")])
        ]
        is_first = run_start_mask(matches["fingerprint"])
        duplicates = matches[~is_first]
        sources = matches[is_first][np.cumsum(is_first)[~is_first] - 1]
        cross_block_tiles = _build_tiles(
            duplicates["doc_id"],
            duplicates["start"],
            sources["doc_id"],
            sources["start"],
        )
        local_tiles = router.unpack(_TILE_DTYPE, parcels)
        return pa.table(
            {
                name: np.concatenate([cross_block_tiles[name], local_tiles[name]])
                for name in cross_block_tiles
            }
        )

    # Sort so that a retried task produces the same block boundaries.
    parcels = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_parcels, PARCEL_SCHEMA
    )
    tiles = (
        router.deliver(parcels)
        .applyInArrow(match_fingerprints, _TILE_SCHEMA)
        .filter("doc_id != source_id OR shift != 0")
    )
    return tiles.groupBy(*_ALIGNMENT_COLUMNS, "tile").agg(bit_or("mask").alias("mask"))


def _drop_consecutive_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows equal to the previous row. They yield the same occurrences and would only add bucket skew."""
    keep_mask = run_start_mask(batch["doc_id"].to_numpy())
    same_id_rows = np.flatnonzero(~keep_mask)
    keep_mask[same_id_rows] = pc.not_equal(
        batch["text"].take(same_id_rows), batch["text"].take(same_id_rows - 1)
    )
    return batch if keep_mask.all() else batch.filter(keep_mask)


def _build_block_parcels(
    block: pa.RecordBatch, k: int, router: BucketRouter, fingerprint_bits: int
) -> pa.Table:
    """Pack the first occurrence of each edge in a block, plus tiles for the duplicates matched within the block.

    A bucket thus gets one record per block for an edge, however frequent it is. Local matching uses all 64 hash bits.
    """
    words = Words.of(block["text"])
    hashes, counts = ngram_hashes(words.hashes(), words.bounds, k)
    ids = np.repeat(block["doc_id"].to_numpy(), counts)
    starts = concat_ranges(0, counts)

    # Packing each hash and its index into one sort key is several times faster than a stable argsort.
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    same_prefix = keys[1:] >> index_bits == keys[:-1] >> index_bits
    prev = order[:-1][same_prefix]
    curr = order[1:][same_prefix]
    is_duplicate = (hashes[prev] == hashes[curr]) & (
        (ids[prev] < ids[curr]) | (starts[prev] <= starts[curr])
    )
    source_idx = np.full(len(hashes), -1)
    source_idx[curr[is_duplicate]] = prev[is_duplicate]

    is_first = source_idx < 0
    dup_idx = np.flatnonzero(source_idx >= 0)
    block_id = block["doc_id"][0].as_py()
    tiles = _build_tiles(
        ids[dup_idx],
        starts[dup_idx],
        ids[source_idx[dup_idx]],
        starts[source_idx[dup_idx]],
    )
    hashes = hashes[is_first]
    occurrences = {
        "fingerprint": hashes & (1 << fingerprint_bits) - 1,
        "doc_id": ids[is_first],
        "start": starts[is_first],
    }
    return pa.concat_tables(
        [
            router.pack(
                _OCCURRENCE_DTYPE,
                block_id,
                bucket=router.bucket_of(hashes),
                **occurrences,
            ),
            router.pack(
                _TILE_DTYPE,
                block_id,
                bucket=router.bucket_of(mix(tiles["doc_id"].view(np.uint64))),
                **tiles,
            ),
        ]
    )


def _build_tiles(
    ids: np.ndarray,
    starts: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
) -> dict:
    """Build tile columns, merging consecutive occurrences with the same tile key into one bitmask."""
    keys = {
        "doc_id": ids,
        "source_id": source_ids,
        "shift": source_starts - starts,
        "tile": starts // 64,
    }
    run_starts = np.flatnonzero(run_start_mask(*keys.values()))
    masks = np.bitwise_or.reduceat(np.int64(1) << starts % 64, run_starts)
    return {name: values[run_starts] for name, values in keys.items()} | {"mask": masks}


def _compact_paths(edges: DataFrame, k: int) -> DataFrame:
    """Merge duplicate edges into maximal paths that stay aligned with their source, returned as word spans.

    The edge at word p runs from node p to node p + 1. A node with both an incoming and an outgoing edge is interior.
    """
    join_keys = [*_ALIGNMENT_COLUMNS, "tile"]
    shifted_mask_expr = "stack(2, tile, shiftleft(mask, 1), tile + 1, shiftrightunsigned(mask, 63)) AS (tile, entered)"
    incoming = edges.selectExpr(*_ALIGNMENT_COLUMNS, shifted_mask_expr).filter(
        "entered != 0"
    )
    incoming = incoming.groupBy(join_keys).agg(bit_or("entered").alias("entered"))
    endpoints = (
        edges.join(incoming, join_keys, "full")
        .withColumn("ends", zeroifnull("mask").bitwiseXOR(zeroifnull("entered")))
        .filter("ends != 0")
        .withColumn(
            "bit",
            explode(expr("filter(sequence(0, 63), bit -> getbit(ends, bit) = 1)")),
        )
        .selectExpr(
            *_ALIGNMENT_COLUMNS,
            "64 * tile + bit AS start",
            "getbit(mask, bit) = 1 AS opens",
        )
    )
    edge_count = lead("start").over(
        Window.partitionBy(_ALIGNMENT_COLUMNS).orderBy("start")
    ) - col("start")
    paths = endpoints.withColumn("length", edge_count + (k - 1)).filter("opens")
    return paths.selectExpr(
        *_SPAN_COLUMNS, "source_id", "start + shift AS source_start"
    )


def _span_digests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` of the words in each distinct span and ``variant``; null if the text is too short.

    A text is read once per few thousand spans, so a document that is the source of many paths is spread across tasks.
    """
    spans = spans.distinct()
    salt_counts = spans.groupBy("doc_id").agg(
        ceil(count("*") / _SPANS_PER_ROW).alias("lanes")
    )
    span_groups = materialise(
        skew_join_aggregate(spans, salt_counts, "doc_id")
        .groupBy("doc_id", pmod(xxhash64("start", "length"), "lanes").alias("lane"))
        .agg(collect_list(array("start", "length")).alias("spans"))
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        row_type = pa.struct(zip([*_SPAN_COLUMNS, "variant", "digest"], types))
        for batch in read_ahead(batches):
            rows = []
            for doc_id, variant, text, doc_spans in zip(*batch.to_pydict().values()):
                words = text.split()
                for start, length in doc_spans:
                    passage = words[start : start + length]
                    digest = (
                        hashlib.sha256(b" ".join(passage)).digest()
                        if len(passage) == length
                        else None
                    )
                    rows.append((doc_id, start, length, variant, digest))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    digests = materialise(
        texts.join(span_groups, "doc_id")
        .select(
            "doc_id",
            xxhash64("text").alias("variant"),
            col("text").cast("binary"),
            "spans",
        )
        .mapInArrow(
            compute_digests,
            "doc_id long, start int, length int, variant long, digest binary",
        )
        .distinct()
    )
    release_materialised(span_groups)
    return digests


def _match_by_words(texts: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Find the true duplicate edges in paths that failed verification against their sources.

    The first occurrence of such an edge has the same fingerprint, so it is in one of these paths or their sources.
    """
    spans = paths.select(_SPAN_COLUMNS).union(paths.select(_SOURCE_SPAN_COLUMNS))
    starts = sequence("start", col("start") + col("length") - k)
    edges = _span_digests(
        texts, spans.withColumns({"start": explode(starts), "length": lit(k)})
    )
    position = struct(
        col("doc_id").alias("source_id"), col("start").alias("source_start")
    )
    first_occurrences = edges.groupBy("digest").agg(F.min(position).alias("first"))
    duplicates = skew_join_aggregate(edges, first_occurrences, "digest").filter(
        position != col("first")
    )
    return duplicates.select(*_SPAN_COLUMNS, "first.*", "variant")


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    """Remove word spans from a text. ``spans`` must be sorted by start."""
    words = text.split()
    kept_words = []
    removed_spans = []
    removed_end = 0
    for span in spans or ():
        if removed_spans and span["start"] <= removed_end:
            start = removed_spans.pop()[0]
        else:
            start = span["start"]
            kept_words += words[removed_end:start]
        removed_end = max(removed_end, span["end"])
        removed_spans.append((start, removed_end))
    kept_words += words[removed_end:]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_spans,
        b" ".join(kept_words),
    )
