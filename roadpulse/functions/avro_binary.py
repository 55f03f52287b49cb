"""Vectorised Avro binary encoding and decoding for flat records of required or nullable strings, doubles and longs.

Spark's own Avro module is a separate dependency. These functions use NumPy instead and process
each field across a whole batch at once, avoiding per-message Python overhead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadpulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

SUPPORTED_TYPES = ("string", "double", "long")

# Integers are zigzag varints: seven bits per byte, least significant first, plus a high continuation bit.
# A length or union index takes at most five bytes, and a long at most ten.
_SHORT, _LONG = 5, 10
_CONTINUATION_BIT = 0x80
_DOUBLE_BYTE_OFFSETS = np.arange(8)


class Field(NamedTuple):
    """An Avro record field. A nullable field is a union with null at index ``null_branch``."""

    name: str
    kind: str
    null_branch: int | None = None

    @classmethod
    def declared(cls, name: str, avro_type: object) -> Field:
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            return cls(
                name, avro_type[1 - avro_type.index("null")], avro_type.index("null")
            )
        return cls(name, avro_type)


def decode_record(data: Column, fields: Sequence[Field]) -> Column:
    """Decode a record into a struct with strings as raw bytes. Return null if it is truncated or malformed."""
    schema = ", ".join(
        f"`{name}` {'binary' if kind == 'string' else kind}" for name, kind, _ in fields
    )

    def decode(values: pa.Array) -> pa.Array:
        reader = _BatchReader(values)
        columns = [reader.field(field) for field in fields]
        return pa.StructArray.from_arrays(
            columns, [field.name for field in fields], mask=pa.array(~reader.whole)
        )

    return arrow_udf(decode, schema)(data)


def encode_record(values: Sequence[Column], fields: Sequence[Field]) -> Column:
    """Encode the columns as an Avro binary record. Required fields must not be null."""

    def encode(*columns: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(*map(_encode_field, columns, fields), b"")

    return arrow_udf(encode, "binary")(*values)


class _BatchReader:
    """A batch decoder with one cursor per record. ``whole`` marks the records read without error so far."""

    def __init__(self, values: pa.Array) -> None:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        # The padding lets a fixed-width read run past the end of the last message.
        self._data = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, _LONG))
        self._cursor = offsets[:-1]
        self._end = offsets[1:]
        self.whole = np.ones(len(values), bool)

    def field(self, field: Field) -> pa.Array:
        present = np.ones(len(self.whole), bool)
        if field.null_branch is not None:
            union_index = self._number(present, _SHORT)
            self.whole &= (union_index == 0) | (union_index == 1)
            present = union_index != field.null_branch
        if field.kind == "long":
            return pa.array(self._number(present, _LONG), mask=~present)
        if field.kind == "double":
            starts, _ = self._advance(present * len(_DOUBLE_BYTE_OFFSETS))
            return pa.array(
                self._data[starts[:, None] + _DOUBLE_BYTE_OFFSETS].view("<f8").ravel(),
                mask=~present,
            )
        starts, lengths = self._advance(self._number(present, _SHORT))
        positions = np.arange(lengths.sum()) + np.repeat(
            starts - (lengths.cumsum() - lengths), lengths
        )
        return pc.if_else(present, _binary_array(self._data[positions], lengths), None)

    def _advance(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``lengths`` bytes and return their start offsets and lengths. Malformed records do not advance."""
        self.whole &= (lengths >= 0) & (self._cursor + lengths <= self._end)
        starts = self._cursor
        lengths = lengths * self.whole
        self._cursor = starts + lengths
        return starts, lengths

    def _number(self, present: np.ndarray, max_bytes: int) -> np.ndarray:
        """Decode the next zigzag varint where ``present`` is true, and return 0 elsewhere."""
        zigzag = np.zeros(len(present), np.uint64)
        lengths = np.zeros(len(present), np.int64)
        has_more = present.copy()
        for byte_index in range(max_bytes):
            if not has_more.any():
                break
            byte = self._data[self._cursor + byte_index] * has_more
            zigzag |= (byte % _CONTINUATION_BIT).astype(np.uint64) << 7 * byte_index
            lengths += has_more
            has_more = byte >= _CONTINUATION_BIT
        self.whole &= ~has_more
        self._advance(lengths)
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)


def _encode_field(column: pa.Array, field: Field) -> pa.Array:
    if field.kind == "long":
        payload = _encode_varints(column.fill_null(0).to_numpy(), _LONG)
    elif field.kind == "double":
        values = column.to_numpy(zero_copy_only=False)
        canonical = np.where(np.isnan(values), np.nan, values).astype("<f8")
        payload = _binary_array(
            canonical.view(np.uint8), np.full(len(column), len(_DOUBLE_BYTE_OFFSETS))
        )
    else:
        text = column.cast(pa.binary()).fill_null(b"")
        payload = pc.binary_join_element_wise(
            _encode_varints(pc.binary_length(text).to_numpy(), _SHORT), text, b""
        )
    if field.null_branch is None:
        return payload
    null_tag = bytes([2 * field.null_branch])
    value_tag = bytes([2 - 2 * field.null_branch])
    return pc.if_else(
        column.is_null(), null_tag, pc.binary_join_element_wise(value_tag, payload, b"")
    )


def _encode_varints(values: np.ndarray, max_bytes: int) -> pa.Array:
    values = values.astype(np.int64)
    shifts = 7 * np.arange(max_bytes, dtype=np.uint64)
    shifted = (values << 1 ^ values >> 63).view(np.uint64)[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = np.where(
        shifted >= _CONTINUATION_BIT, shifted | _CONTINUATION_BIT, shifted
    ).astype(np.uint8)
    return _binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
