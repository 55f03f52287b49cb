"""Block-level sampling that mixes corpus sources according to target weights.

Each source's words are packed into fixed-length blocks. Every output shard samples its per-source block counts from
a multinomial distribution. Each source's draws are mapped through a pseudorandom permutation of its block indices,
reseeded every epoch, and the blocks are joined by index. No block repeats until all blocks of its source are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm import corpus
from roadpulse.llm.arrays import mix, parent_indices, concat_ranges
from roadpulse.llm.crowds import HOT_KEY_THRESHOLD, number_hot_key_rows
from roadpulse.llm.tasks import buffered_arrow_udf
from roadpulse.llm.words import Words, map_in_chunks, text_chunks
from roadpulse.operators.ordered import preceding_frame
from roadpulse.session import materialise

# Weights are configured per source, so the source list is held in memory and broadcast.
MAX_SOURCES = 100_000
DOCUMENTS_PER_SLICE = 1024

_FEISTEL_ROUNDS = 4

Source = str | None


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source)]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(max_epochs * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising the permutation.

    Uses a Feistel network over a power-of-four domain, with cycle walking for out-of-range results.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending_rows = np.arange(len(indices))
    while len(pending_rows):
        bits = half_bits[pending_rows]
        key = keys[pending_rows]
        low_mask = (np.uint64(1) << bits) - 1
        left = values[pending_rows] >> bits
        right = values[pending_rows] & low_mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ mix(mix(key + round_idx) + right) & low_mask
        values[pending_rows] = left << bits | right
        pending_rows = pending_rows[values[pending_rows] >= sizes[pending_rows]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """Assigns blocks to shard slots. ``sizes`` and ``quotas`` are each source's available and target word counts."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    blocks_per_shard: int
    seed: int

    @property
    def blocks_per_epoch(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        full_epochs, remaining_words = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self.blocks_per_epoch + -(
            -remaining_words // self.block_words
        )

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.blocks_per_shard)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source draw counts for all preceding shards combined and for this shard.

        Bisects the shard range until one shard remains. At each step, the lower half samples its counts from a
        multinomial over the range's counts, resampling any draws from exhausted sources. The totals are therefore
        exact, and each shard can compute its counts independently.
        """
        low = 0
        high = self.shards
        preceding_counts = np.zeros_like(self.sizes)
        counts = self.draws
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            sampled = np.zeros_like(counts)
            while unfilled_slots := (mid - low) * self.blocks_per_shard - sampled.sum():
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(unfilled_slots, remaining / remaining.sum()),
                    remaining,
                )
            if shard < mid:
                high, counts = mid, sampled
            else:
                low = mid
                preceding_counts = preceding_counts + sampled
                counts = counts - sampled
        return preceding_counts, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the block assigned to each slot of the shard.

        A source's partial block comes last in each epoch, and its final draw is truncated to fit the quota.
        """
        preceding_counts, counts = self.counts(shard)
        source_idx = parent_indices(counts)
        size = self.sizes[source_idx]
        full_blocks = self.sizes[source_idx] // self.block_words
        epoch, draw_idx = np.divmod(
            concat_ranges(preceding_counts, counts), self.blocks_per_epoch[source_idx]
        )
        keys = mix(
            mix(mix(source_idx.view(np.uint64)) + self.seed) + epoch.view(np.uint64)
        )
        block = draw_idx.copy()
        is_full = draw_idx < full_blocks
        block[is_full] = permute(draw_idx[is_full], full_blocks[is_full], keys[is_full])
        remaining_words = (
            np.minimum(size, self.quotas[source_idx] - epoch * size)
            - draw_idx * self.block_words
        )
        columns = {
            "shard": np.full(len(source_idx), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(
                len(source_idx)
            ),
            "source_number": source_idx,
            "epoch": epoch,
            "block": block,
            "words": np.minimum(remaining_words, self.block_words),
        }
        return pa.record_batch(columns)


class Mixer:
    """Counts the words in a corpus and samples mixtures by its ``source`` column.

    ``sizes`` maps each source to its word count, in code point order; null is a separate source and sorts last. Null
    and blank texts have no words and are never sampled. Rows are not deduplicated by id: every duplicate is packed,
    and the copies of a row that occurs more than ``crowd_rows`` times are spread across its source. Results depend on
    the rows and the seed, but not on row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        seed: int = 0,
        max_sources: int = MAX_SOURCES,
        crowd_rows: int = HOT_KEY_THRESHOLD,
    ) -> None:
        @arrow_udf("long")
        def count_words(texts: pa.Array) -> pa.Array:
            return map_in_chunks(lambda chunk: Words.of(chunk).counts, texts)

        self._seed = seed
        self._spark = corpus.configure_session(docs.sparkSession)
        content = struct(corpus.doc_id(), corpus.text(), "source")
        self._docs = number_hot_key_rows(
            docs, content, crowd_rows, narrow_part=corpus.doc_id()
        )
        source = col("source").cast("string")
        doc_sizes = materialise(
            self._docs.select(
                self._key(), source, count_words(corpus.text()).alias("size")
            )
        )
        source_stats = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size"), count("*"))
            .limit(max_sources + 1)
            .collect()
        )
        if len(source_stats) > max_sources:
            raise ValueError(
                f"there are more than {max_sources} sources; group them, or raise max_sources"
            )
        source_stats.sort(key=lambda row: (row[0] is None, row[0] or ""))
        self.sizes: dict[Source, int] = {name: size for name, size, _ in source_stats}
        # Slice size and slice count both grow no faster than the square root of the source's row count.
        slice_counts = [
            min(-(-num_rows // DOCUMENTS_PER_SLICE), math.isqrt(num_rows))
            for _, _, num_rows in source_stats
        ]
        self._packed = materialise(self._pack(doc_sizes, slice_counts))

    def mix(
        self,
        targets: Mapping[Source, float],
        block_words: int = 2048,
        blocks_per_shard: int = 8192,
    ) -> DataFrame:
        """Return the document segments for each ``shard`` and ``slot``, exactly meeting the rounded word targets.

        A segment covers ``length`` words of ``doc_id`` from word ``start``, and is placed at ``position`` in its block.
        ``epoch`` is the number of previous passes over its source.
        """
        sizes = np.array(list(self.sizes.values()), np.int64)
        quotas = np.array(
            [round(targets.get(source, 0)) for source in self.sizes], np.int64
        ) * (sizes > 0)
        schedule = Schedule(sizes, quotas, block_words, blocks_per_shard, self._seed)

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                schedule.slots(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        slot_schema = "shard long, slot long, source_number long, epoch long, block long, words long"
        slots = self._spark.range(schedule.shards).mapInArrow(
            generate_slots, slot_schema
        )
        spanned_blocks = expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        offset = col("offset")
        block_start = col("block") * block_words
        start = greatest(offset, block_start)
        end = least(offset + col("size"), block_start + col("words"))
        return (
            self._packed.filter("size > 0")
            .withColumn("block", explode(spanned_blocks))
            .join(slots.hint("shuffle_hash"), ["source_number", "block"])
            .filter(start < end)
            .select(
                "shard",
                "slot",
                (start - block_start).alias("position"),
                corpus.doc_id_from_key(col("row_key")).alias("doc_id"),
                (start - offset).alias("start"),
                (end - start).alias("length"),
                "epoch",
                "row_key",
                "offset",
            )
        )

    def usage(self, segments: DataFrame, targets: Mapping[Source, float]) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and sampled words (``taken``)."""
        sampled_counts = segments.groupBy("row_key", "offset").agg(
            F.sum("length").alias("taken")
        )
        sources = self._per_source(
            source_size=pa.array(self.sizes.values(), pa.int64()),
            target=pa.array(
                [targets.get(source, 0) for source in self.sizes], pa.float64()
            ),
        )
        return (
            self._packed.join(sampled_counts, ["row_key", "offset"], "left")
            .join(sources, "source_number")
            .withColumns(
                {
                    "doc_id": corpus.doc_id_from_key(col("row_key")),
                    "taken": zeroifnull("taken"),
                }
            )
            .select("doc_id", "size", "source_size", "target", "taken")
        )

    def blocks(self, segments: DataFrame) -> DataFrame:
        """Return the block's ``doc_ids`` and ``text`` for each ``shard`` and ``slot``, joining segments with newlines."""
        passages = self._with_text(
            segments.withColumn("spans", array(array("start", "length")))
        )
        sorted_segments = sort_array(
            collect_list(struct("position", "doc_id", "passage"))
        )
        blocks = passages.groupBy("shard", "slot").agg(sorted_segments.alias("pieces"))
        text = array_join("pieces.passage", "\n")
        return blocks.select(
            "shard", "slot", col("pieces.doc_id").alias("doc_ids"), text.alias("text")
        )

    def documents(self, segments: DataFrame) -> DataFrame:
        """Return the mixture as one row per sampled document and epoch, keeping only the sampled words."""
        spans = sort_array(collect_list(array("start", "length")))
        sampled_docs = self._with_text(
            segments.groupBy("row_key", "offset", "epoch").agg(spans.alias("spans"))
        )
        columns = (col("row")[name].alias(name) for name in corpus.DOCUMENT_COLUMNS)
        return corpus.with_text(
            sampled_docs.select(*columns, "passage"), col("passage")
        )

    @staticmethod
    def _key() -> Column:
        return corpus.row_key(xxhash64(corpus.text(), "source", "copy"))

    def _per_source(self, **columns: pa.Array) -> DataFrame:
        table = pa.table({"source_number": np.arange(len(self.sizes)), **columns})
        return broadcast(self._spark.createDataFrame(table))

    def _pack(self, doc_sizes: DataFrame, slice_counts: list[int]) -> DataFrame:
        """Order each source's rows by hash and compute each row's cumulative word ``offset``."""
        sources = self._per_source(
            name=pa.array(list(self.sizes), pa.string()),
            slices=pa.array(slice_counts, pa.int64()),
        )
        sliced = (
            doc_sizes.join(sources, col("source").eqNullSafe(col("name")))
            .withColumn(
                "draw", shiftrightunsigned(xxhash64("row_key", lit(self._seed)), 32)
            )
            .selectExpr(
                "row_key",
                "size",
                "source_number",
                "draw",
                "shiftright(draw * slices, 32) AS slice",
            )
        )
        slice_start = F.sum("words").over(
            preceding_frame(Window.partitionBy("source_number").orderBy("slice"))
        )
        slice_sizes = sliced.groupBy("source_number", "slice").agg(
            F.sum("size").alias("words")
        )
        slice_window = preceding_frame(
            Window.partitionBy("source_number", "slice").orderBy("draw", "row_key")
        )
        offset = zeroifnull("slice_start") + zeroifnull(
            F.sum("size").over(slice_window)
        )
        joined = sliced.join(
            slice_sizes.withColumn("slice_start", slice_start),
            ["source_number", "slice"],
        )
        return joined.select("row_key", "size", "source_number", offset.alias("offset"))

    def _with_text(self, doc_spans: DataFrame) -> DataFrame:
        """Add the full document as ``row`` and the text covered by ``spans`` as ``passage``."""

        @buffered_arrow_udf("string")
        def extract_passage(texts: pa.Array, spans: pa.Array) -> pa.Array:
            passages = (
                text
                for chunk in text_chunks(texts)
                for text in _extract_passages(texts[chunk], spans[chunk].to_pylist())
            )
            return pa.array(passages, pa.binary()).view(pa.string())

        joined = doc_spans.join(
            corpus.deduplicate_by_row_key(self._docs, self._key()), "row_key"
        )
        return joined.withColumn("passage", extract_passage("row.text", "spans"))


def _extract_passages(texts: pa.Array, spans: list[list[list[int]]]) -> Iterator[bytes]:
    """Yield each text's spans, merged where adjacent and joined with newlines. Fully covered texts are unchanged."""
    words = Words.of(texts)
    for text, first_word, num_words, doc_spans in zip(
        texts.cast(pa.binary()), words.bounds, words.counts, spans
    ):
        starts = {first_word + start for start, _ in doc_spans}
        ends = {first_word + start + length for start, length in doc_spans}
        merged_spans = list(zip(sorted(starts - ends), sorted(ends - starts)))
        if merged_spans == [(first_word, first_word + num_words)]:
            yield text.as_py()
        else:
            yield b"\n".join(
                words.data[words.starts[start] : words.ends[end - 1]].tobytes()
                for start, end in merged_spans
            )
