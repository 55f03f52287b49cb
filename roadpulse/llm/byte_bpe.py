"""Byte-level BPE over Arrow batches: encode texts to token ids with character offsets, and decode ids to texts."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from roadpulse.llm import corpus
from roadpulse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_lengths,
    slices_by_size,
)
from roadpulse.llm.tasks import buffered_arrow_udf, read_ahead
from roadpulse.llm.words import CHUNK_BYTES, not_space, text_chunks, utf8_buffers

# Vocabularies map each byte to a printable character: itself if printable in Latin-1, otherwise one from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]

_BYTES_PER_CALL = 1 << 12


class ByteBpe:
    """A byte-level BPE tokenizer whose vocabulary is broadcast to the executors.

    The vocabulary file has one base64 token and its rank per line. Texts are pre-tokenized with the GPT-2 pattern.
    There are no special tokens, so their literal forms are encoded as ordinary text. Each row is processed
    independently and in full, so duplicate rows and null ids get no special treatment.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in lines
        }
        # Derive merges from ranks: adjacent tokens merge if their concatenation is a token, lowest rank first.
        splits = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        sc = corpus.configure_session(spark).sparkContext
        self._definition = sc.broadcast(tokenizer.to_str())
        self._token_bytes = sc.broadcast(_token_bytes(tokenizer.get_vocab()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, which is an empty array for a null or empty text."""
        return docs.withColumn(
            "token_ids", self._encoded(lambda ids, _: ids, "array<int>")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add a ``tokens`` struct with the ``packed`` token ids of the text and the bytes ``decoded`` from them.

        Ids are packed as little-endian unsigned 32-bit integers, the format that training jobs read. Encoding and
        decoding run in the same worker, so the ids are serialised out of Python only once.
        """

        def pack_and_decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
            packed = _binary_array(
                ids.flatten().to_numpy().astype("<i4", copy=False),
                4 * lengths_to_offsets(list_lengths(ids)),
            )
            return pa.StructArray.from_arrays(
                [packed, _decode(ids, token_bytes)], ["packed", "decoded"]
            )

        return docs.withColumn(
            "tokens", self._encoded(pack_and_decode, "packed binary, decoded binary")
        )

    def with_offsets(self, encoded: DataFrame) -> DataFrame:
        """Add ``offsets``: the ``start`` and exclusive ``end`` of each token in its text, in code points.

        When a character is split across several tokens, each token's span includes that character.
        """
        token_bytes = self._token_bytes

        @buffered_arrow_udf("array<struct<start: int, end: int>>")
        def compute_offsets(ids: pa.Array) -> pa.Array:
            data, bounds = utf8_buffers(token_bytes.value)
            is_char_start = np.append(data & 0xC0 != 0x80, True)
            char_counts = np.diff(lengths_to_offsets(is_char_start)[bounds])
            starts_mid_char = ~is_char_start[bounds[:-1]]
            chunks = slices_by_size(list_lengths(ids), CHUNK_BYTES)
            return pa.concat_arrays(
                [
                    _token_offsets(ids[chunk], char_counts, starts_mid_char)
                    for chunk in chunks
                ]
            )

        return encoded.withColumn("offsets", compute_offsets("token_ids"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids``, adding the exact ``decoded_bytes`` and the ``decoded_text``.

        Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A character
        truncated at either end of the row decodes to U+FFFD, as does a null or unknown id. A null array is
        treated as empty.
        """
        token_bytes = self._token_bytes

        @buffered_arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return _decode(ids, token_bytes.value)

        decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
        return encoded.withColumn(
            "decoded_bytes", decode_batch("token_ids")
        ).withColumn("decoded_text", decoded_text)

    def _encoded(
        self, postprocess: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
    ) -> Column:
        """Return a column that encodes each batch and calls ``postprocess`` with its ids and the id-to-bytes table."""
        tokenizer_json = self._definition
        token_bytes = self._token_bytes

        @arrow_udf(return_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = Tokenizer.from_str(tokenizer_json.value)
            sizes = pc.binary_length(token_bytes.value).to_numpy()
            return (
                postprocess(_encode(tokenizer, sizes, texts), token_bytes.value)
                for texts in read_ahead(batches)
            )

        return encode(make_valid_utf8(corpus.text()))


def _token_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Build the id-to-bytes lookup table by inverting the byte mapping. An extra last entry covers unknown ids."""
    table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        table[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(table, pa.binary())


def _to_lookup_indices(ids: pa.Array, table_size: int) -> np.ndarray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    return np.where((flat_ids >= 0) & (flat_ids < table_size), flat_ids, table_size - 1)


def _split_at_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts before each whitespace run that starts with an ASCII character. No token spans these splits."""
    data, bounds = utf8_buffers(texts)
    is_non_space = not_space(data)
    split_mask = np.zeros(len(data) + 1, bool)
    np.greater(is_non_space[:-1], is_non_space[1:], out=split_mask[1:-1])
    after_multibyte = np.flatnonzero(split_mask[1:] & (data >= 0x80)) + 1
    split_mask[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    split_mask[bounds] = True
    offsets = np.flatnonzero(split_mask).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return list_array(np.searchsorted(offsets, bounds), pieces)


def _encode(tokenizer: Tokenizer, token_sizes: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode texts to token ids. Most words repeat within a batch, so each distinct piece is tokenized only once."""
    pieces = pa.concat_arrays(
        [_split_at_whitespace(texts[chunk]) for chunk in text_chunks(texts)]
    )
    dict_encoded = pieces.flatten().dictionary_encode()
    distinct_pieces = dict_encoded.dictionary
    id_chunks = [np.empty(0, np.int32)]
    for chunk in text_chunks(distinct_pieces, _BYTES_PER_CALL):
        words = distinct_pieces[chunk].to_numpy(zero_copy_only=False).tolist()
        [encoding] = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    # Tokens cover every byte, so their cumulative sizes locate the end of each piece's tokens.
    ids_by_piece = list_array(
        np.searchsorted(
            lengths_to_offsets(token_sizes[ids]), utf8_buffers(distinct_pieces)[1]
        ),
        ids,
    ).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
    )


def _token_offsets(
    ids: pa.Array, char_counts: np.ndarray, starts_mid_char: np.ndarray
) -> pa.Array:
    """Compute the character span of each token within its row.

    ``char_counts`` is the number of characters that start in each token; ``starts_mid_char`` flags tokens that
    start with a UTF-8 continuation byte.
    """
    tokens = _to_lookup_indices(ids, len(char_counts))
    lengths = list_lengths(ids)
    bounds = lengths_to_offsets(lengths)
    char_offsets = lengths_to_offsets(char_counts[tokens])
    row_starts = np.repeat(char_offsets[bounds[:-1]], lengths)
    starts = np.maximum(char_offsets[:-1] - row_starts - starts_mid_char[tokens], 0)
    ends = char_offsets[1:] - row_starts
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(bounds, spans)


def _decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    def decode_chunk(chunk_ids: pa.Array) -> pa.Array:
        data, token_bounds = utf8_buffers(
            token_bytes.take(_to_lookup_indices(chunk_ids, len(token_bytes)))
        )
        return _binary_array(
            data, token_bounds[lengths_to_offsets(list_lengths(chunk_ids))]
        )

    return pa.concat_arrays(
        [
            decode_chunk(ids[chunk])
            for chunk in slices_by_size(list_lengths(ids), CHUNK_BYTES // 4)
        ]
    )


def _binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
