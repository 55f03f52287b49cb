"""Vectorised word tokenisation and hashing for Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.arrays import lengths_to_offsets, mix, slices_by_size, concat_ranges

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets into that buffer."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly ``chunk_bytes`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array | np.ndarray], texts: pa.Array
) -> pa.Array:
    """Apply ``func`` to each chunk and concatenate the results. ``func`` must return one value per text."""
    return pa.concat_arrays(
        [pa.array(func(texts[row_slice])) for row_slice in text_chunks(texts)]
    )


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans: word i is ``data[starts[i]:ends[i]]``, and text t holds words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> Words:
        data, text_offsets = utf8_buffers(texts)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask ^ continues_word[:-1])
        ends = np.flatnonzero(word_mask ^ continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = np.clip(self.ends - self.starts, None, prefix_bytes)
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix(mix(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(extra_blocks)[:-1],
        )
        return mix(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the n-gram count per text."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    if not counts.any():
        return hashes[:0], counts
    # Doubling the n-gram length at each step needs only O(log n) passes over the array.
    ngrams, length = hashes, 1
    for bit in bin(n)[3:]:
        ngrams = (
            ngrams[:-length] * pow(_HASH_MULTIPLIER, length, 1 << 64) + ngrams[length:]
        )
        length = 2 * length
        if bit == "1":
            ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[length:]
            length = length + 1
    return mix(ngrams[concat_ranges(offsets[:-1], counts)]), counts
