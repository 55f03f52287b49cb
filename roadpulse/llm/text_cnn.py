"""A convolutional text classifier based on Kim (EMNLP 2014), with hashed embeddings in place of a vocabulary.

A word's embedding is the sum of three rows of one table. Two are indexed by a hash of the whole word, so a single
collision does not conflate two words, and one by a hash of its prefix, which is shared by its inflected forms.
Convolutions of several kernel widths run over the full text, followed by global max pooling and a logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.llm.arrays import lengths_to_offsets, slices_by_size, concat_ranges
from roadpulse.llm.words import Words

TABLE_BITS = 20
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4

_STEM_BYTES = 5
_ROWS_PER_WORD = 3
_PADDING = max(KERNEL_WIDTHS) - 1
_FILTER_WIDTHS = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
# All filters are zero-padded to the maximum kernel width.
_FILTER_MASK = (
    np.arange(max(KERNEL_WIDTHS) * EMBEDDING_DIM)
    < EMBEDDING_DIM * _FILTER_WIDTHS[:, None]
).astype(np.float32)
_WORDS_PER_STEP = 16_000
_WINDOWS_PER_BATCH = 1 << 14


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of lower-case letters, digits and non-ASCII bytes, except Latin-1 and U+2000-U+207F punctuation."""
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_starts = np.flatnonzero(data == 0xE2)
    mask[latin1_starts[:, None] + np.arange(2)] = False
    mask[general_starts[data[general_starts + 1] <= 0x81, None] + np.arange(3)] = False
    return mask


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's three embedding indices packed into one integer, and the word count of each text."""
    words = Words.of(pc.utf8_lower(texts), _is_word_byte)
    codes = (
        words.hashes() >> 64 - 2 * TABLE_BITS << TABLE_BITS
        | words.hashes(_STEM_BYTES) >> 64 - TABLE_BITS
    )
    return codes.view(np.int64), words.counts


def _embedding_indices(codes: np.ndarray) -> list[np.ndarray]:
    return [
        codes >> TABLE_BITS * i & (1 << TABLE_BITS) - 1 for i in range(_ROWS_PER_WORD)
    ]


def _pad_codes(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with code 0, so that no window spans two texts and empty texts still have windows."""
    offsets = lengths_to_offsets(counts + _PADDING)
    padded = np.zeros(offsets[-1] + _PADDING, np.int64)
    padded[concat_ranges(offsets[:-1] + _PADDING, counts)] = codes
    return padded, offsets


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


@dataclass
class TextCnn:
    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, codes: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 600
    ) -> TextCnn:
        """Train with Adagrad on the logistic loss. If either class is missing, predict the smoothed positive rate."""
        rng = np.random.default_rng(0)
        offsets = lengths_to_offsets(counts)
        model = cls._initial(np.split(codes, offsets[1:-1]), labels, rng)
        if len(set(labels)) < 2:
            model.output[:], model.output_bias[:] = 0, np.log(
                (labels.sum() + 1) / ((1 - labels).sum() + 2)
            )
            return model
        dense_params = (
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        )
        accumulators = [np.full_like(weights, 1e-4) for weights in dense_params]
        row_accumulators = np.full(len(model.table), 0.1)
        batches = []
        while len(batches) < steps:
            order = rng.permutation(len(labels))
            batches += [
                order[batch_slice]
                for batch_slice in slices_by_size(counts[order] + 64, _WORDS_PER_STEP)
            ]
        for batch in batches[:steps]:
            batch_codes = codes[concat_ranges(offsets[batch], counts[batch])]
            gradients, rows, row_gradients = model.gradients(
                batch_codes, counts[batch], labels[batch]
            )
            for weights, gradient, accumulator, lr in zip(
                dense_params, gradients, accumulators, (0.02, 0.1, 0.2, 0.5)
            ):
                accumulator += gradient**2
                weights -= lr * gradient / np.sqrt(accumulator)
            row_accumulators[rows] += (row_gradients**2).mean(axis=1)
            model.table[rows] -= (
                0.1 * row_gradients / np.sqrt(row_accumulators[rows, None])
            )
        return model

    @classmethod
    def _initial(
        cls,
        encoded_texts: list[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> TextCnn:
        """Initialise each embedding's first dimension from its smoothed log-count ratio for label 1, clipped at 0.

        Max pooling propagates a gradient to only one window per filter, so with random initialisation a few
        discriminative words in a long text would rarely be learned.
        """
        doc_freq = np.zeros((2, 1 << TABLE_BITS), np.float32)
        for codes, label in zip(encoded_texts, labels):
            doc_freq[label, np.concatenate(_embedding_indices(codes))] += 1
        expected_freq = doc_freq[0] * (labels.sum() + 1) / ((1 - labels).sum() + 1)
        table = np.zeros((1 << TABLE_BITS, EMBEDDING_DIM), np.float32)
        table[1:, 0] = (
            np.maximum(np.log((doc_freq[1] + 4) / (expected_freq + 4)), 0)[1:]
            / _ROWS_PER_WORD
        )
        filters = (
            rng.normal(0, 0.05, _FILTER_MASK.shape).astype(np.float32) * _FILTER_MASK
        )
        filters[
            np.arange(len(filters)), EMBEDDING_DIM * rng.integers(_FILTER_WIDTHS)
        ] = 1
        filter_bias = np.tile(
            np.linspace(-0.4, -1.2, FILTERS_PER_WIDTH, dtype=np.float32),
            len(KERNEL_WIDTHS),
        )
        return cls(
            table,
            filters,
            filter_bias,
            np.full(len(filters), 0.5, np.float32),
            np.full(1, -2, np.float32),
        )

    def probabilities(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text. Windows are batched to limit memory use on long texts."""
        padded, offsets = _pad_codes(codes, counts)
        pooled = np.full((len(self.filters), len(counts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            feature_maps = (
                self.filters @ self._windows(padded[start : stop + _PADDING]).T
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], batch_max)
        return _sigmoid(
            (np.maximum(pooled.T + self.filter_bias, 0) * self.output).sum(axis=1)
            + self.output_bias
        )

    def gradients(
        self, codes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the summed loss's four dense gradients, the affected embedding row indices, and their gradients."""
        padded, offsets = _pad_codes(codes, counts)
        windows = self._windows(padded)
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
        hidden = np.maximum(
            feature_maps[np.arange(len(self.filters)), max_indices] + self.filter_bias,
            0,
        )
        error = _sigmoid(hidden @ self.output + self.output_bias) - labels
        pooled_gradients = error[:, None] * self.output * (hidden > 0)
        filter_gradients = (
            np.einsum("tf,tfw->fw", pooled_gradients, windows[max_indices])
            * _FILTER_MASK
        )

        word_gradients = (pooled_gradients[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        selected_codes = padded[
            max_indices[:, :, None] + np.arange(max(KERNEL_WIDTHS))
        ].ravel()
        rows, inverse_indices = np.unique(
            np.concatenate(_embedding_indices(selected_codes)), return_inverse=True
        )
        row_gradients = np.zeros((len(rows), EMBEDDING_DIM))
        np.add.at(
            row_gradients, inverse_indices, np.tile(word_gradients, (_ROWS_PER_WORD, 1))
        )
        row_gradients[rows == 0] = 0
        return (
            (
                filter_gradients,
                pooled_gradients.sum(axis=0),
                error @ hidden,
                error.sum(),
            ),
            rows,
            row_gradients,
        )

    def _windows(self, codes: np.ndarray) -> np.ndarray:
        """Return one row per position, concatenating the embeddings in a window of the maximum kernel width."""
        embedded = sum(
            self.table.take(rows, axis=0) for rows in _embedding_indices(codes)
        ).ravel()
        return np.lib.stride_tricks.sliding_window_view(
            embedded, self.filters.shape[1]
        )[::EMBEDDING_DIM].copy()
