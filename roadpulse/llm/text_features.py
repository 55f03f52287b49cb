"""Features that measure how closely a text resembles prose, for any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from roadpulse.llm.arrays import lengths_to_offsets, run_start_mask, parent_indices
from roadpulse.llm.words import Words, ngram_hashes, utf8_buffers

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ).encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "closed_lines",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` from each full text. Most are ratios; all are 0 for an empty text."""
    data, offsets = utf8_buffers(texts)
    histograms = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])],
        np.float64,
    )
    n_bytes = np.maximum(np.diff(offsets), 1)[:, None]
    byte_probs = histograms / n_bytes

    words = Words.of(texts)
    lines = Words.of(texts, lambda data: (data != 0x0A) & (data != 0x0D))
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    distinct_words, top_word_counts = _distinct_and_top_counts(hashes, words.counts)
    trigrams, n_trigrams = ngram_hashes(hashes, words.bounds, 3)

    def sum_per_text(values: np.ndarray, tokens: Words) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[tokens.bounds])

    return np.column_stack(
        [
            histograms @ _BYTE_CLASS_MATRIX / n_bytes,
            -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
                axis=1
            ),
            np.log1p(words.counts),
            np.log1p(sum_per_text(lengths, words) / n_words),
            sum_per_text(lengths <= 3, words) / n_words,
            sum_per_text(lengths >= 20, words) / n_words,
            distinct_words / n_words,
            top_word_counts / n_words,
            sum_per_text(~run_start_mask(hashes, parent_indices(words.counts)), words)
            / n_words,
            (n_trigrams - _distinct_and_top_counts(trigrams, n_trigrams)[0])
            / np.maximum(n_trigrams, 1),
            (lines.counts - _distinct_and_top_counts(lines.hashes(), lines.counts)[0])
            / n_lines,
            sum_per_text(np.isin(data[lines.ends - 1], list(b'.!?"')), lines) / n_lines,
        ]
    )


def _distinct_and_top_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys = np.sort(parent_indices(counts) << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    text_indices = keys[run_starts] >> 40
    top_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(top_counts, text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(text_indices, minlength=len(counts)), top_counts
