"""Ping wire formats: serialisation and deserialisation of messages in batch and streaming DataFrames."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode_outer,
    greatest,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.avro.functions import from_avro, to_avro

from roadpulse import schemas
from roadpulse.functions.avro_binary import (
    SUPPORTED_TYPES,
    Field,
    decode_record,
    encode_record,
)
from roadpulse.functions.json_text import parse_object

# Packaged Avro ping schemas, keyed by schema ID.
SCHEMA_FILES = {
    1: str(Path(__file__).with_name("ping.avsc")),
    2: str(Path(__file__).with_name("ping_v2.avsc")),
}

# Map each payload field to its data type and its output column name.
PAYLOAD_TYPES = dict(field.split() for field in schemas.PAYLOAD_SCHEMA.split(", "))
PING_COLUMNS = {
    name: "timestamp_text" if name == "timestamp" else name for name in PAYLOAD_TYPES
}

FRAMINGS = ("framed", "bare")
# A framed message starts with a zero magic byte followed by a four-byte big-endian schema ID.
_MAGIC_BYTE = b"\x00"
_FRAME_HEADER_SIZE = 5


class MessageFormat(ABC):
    """Base class for ``msg_value`` decoders. Malformed messages never raise an error."""

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded ping columns, dropping messages that fail to decode."""
        return self.try_decode(messages).filter("decoded").drop("decoded")

    def try_decode(self, messages: DataFrame) -> DataFrame:
        """Return all messages with a ``decoded`` flag and the ping columns, which are null if decoding fails."""
        # Filters are not pushed through a generator, so each message is decoded exactly once.
        parsed_df = messages.withColumn(
            "record", explode_outer(self._records(col("msg_value")))
        )
        columns = {"decoded": col("record").isNotNull()}
        for name, dtype in self.field_types().items():
            value = col("record")[name].cast(dtype)
            columns[PING_COLUMNS.get(name, name)] = (
                make_valid_utf8(value) if dtype == "string" else value
            )
        return parsed_df.withColumns(columns).drop("record")

    def field_types(self) -> dict[str, str]:
        """Return the data type of each output field, keyed by field name."""
        return PAYLOAD_TYPES

    @abstractmethod
    def _records(self, value: Column) -> Column:
        """Parse a message into a single-record array. On failure, the array is empty or contains a null."""


class JsonFormat(MessageFormat):
    """One UTF-8 JSON object per message. Fields that are missing or have the wrong type are null."""

    def _records(self, value: Column) -> Column:
        return parse_object(value.cast("string"), schemas.PAYLOAD_SCHEMA)


@dataclass(frozen=True)
class AvroFormat(MessageFormat):
    """One Avro record per message, framed or bare.

    Records with only string, double and long fields (required or optional) need no extra dependencies, and all their
    fields become columns. Other records require Spark's Avro module on the classpath.
    """

    schema: str
    framing: str = "framed"
    schema_id: int = 1

    def __post_init__(self) -> None:
        if self.framing not in FRAMINGS:
            raise ValueError(
                f"framing must be one of {', '.join(FRAMINGS)}, not {self.framing!r}"
            )
        for name, dtype in PAYLOAD_TYPES.items():
            if self.field_types().get(name) != dtype:
                raise ValueError(f"the schema lacks the {dtype} field {name!r}")
        if not self._is_flat and not _has_spark_avro():
            raise ValueError(
                "fields other than strings, doubles and longs need Spark's Avro module"
            )

    @classmethod
    def from_file(
        cls, schema_file: str | None = None, framing: str = "framed", schema_id: int = 1
    ) -> AvroFormat:
        """Load an ``.avsc`` file, defaulting to the packaged schema for ``schema_id``. Fail fast if it is invalid."""
        return cls(
            Path(schema_file or SCHEMA_FILES[schema_id]).read_text(encoding="utf-8"),
            framing,
            schema_id,
        )

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        try:
            return tuple(
                Field.declared(field["name"], field["type"])
                for field in json.loads(self.schema)["fields"]
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError("this is not an Avro record schema") from error

    @property
    def frame(self) -> bytes:
        return (
            _MAGIC_BYTE + self.schema_id.to_bytes(4, "big")
            if self.framing == "framed"
            else b""
        )

    def field_types(self) -> dict[str, str]:
        return {
            field.name: field.kind
            for field in self.fields
            if field.kind in SUPPORTED_TYPES
        }

    def encode(self, pings: DataFrame) -> DataFrame:
        """Serialise each ping into a ``msg_value`` column. All pings must satisfy ``is_encodable``."""
        values = [self._value(field) for field in self.fields]
        record = (
            encode_record(values, self.fields)
            if self._is_flat
            else to_avro(struct(*values), self.schema)
        )
        return pings.withColumn("msg_value", concat(lit(self.frame), record))

    def is_encodable(self) -> Column:
        """Return a predicate that is true when all required fields are non-null."""
        not_null_checks = (
            self._value(field).isNotNull()
            for field in self.fields
            if field.null_branch is None
        )
        return reduce(lambda a, b: a & b, not_null_checks, lit(True))

    @property
    def _is_flat(self) -> bool:
        return all(field.kind in SUPPORTED_TYPES for field in self.fields)

    def _records(self, value: Column) -> Column:
        if self.framing == "framed":
            is_framed = substring(value, 1, 1) == lit(_MAGIC_BYTE)
            value = when(
                is_framed, substring(value, _FRAME_HEADER_SIZE + 1, length(value))
            )
        if self._is_flat:
            return array(decode_record(value, self.fields))
        # In PERMISSIVE mode, Spark decodes a malformed message as a record with all fields null.
        record = from_avro(value, self.schema, {"mode": "PERMISSIVE"})
        return F.filter(
            array(record),
            lambda r: greatest(*(r[field.name].isNotNull() for field in self.fields)),
        )

    @staticmethod
    def _value(field: Field) -> Column:
        column = col(PING_COLUMNS.get(field.name, field.name))
        return (
            column.cast(field.kind) if field.kind in SUPPORTED_TYPES else column
        ).alias(field.name)


class AvroVersions(MessageFormat):
    """Decodes framed messages using the schema ID in the header. Unknown IDs fall back to the lowest known ID.

    The output has the schema ``version`` used and the union of all schemas' fields, with missing fields set to null.
    """

    def __init__(self, schema_files: Mapping[int | str, str] = SCHEMA_FILES) -> None:
        sorted_files = sorted(
            (int(schema_id), file) for schema_id, file in schema_files.items()
        )
        self.versions = [
            AvroFormat.from_file(file, schema_id=schema_id)
            for schema_id, file in sorted_files
        ]

    def field_types(self) -> dict[str, str]:
        return {
            name: dtype
            for version in self.versions
            for name, dtype in version.field_types().items()
        }

    def try_decode(self, messages: DataFrame) -> DataFrame:
        header = substring("msg_value", 1, _FRAME_HEADER_SIZE)
        cases = (
            when(header == lit(version.frame), version.schema_id)
            for version in self.versions
        )
        return super().try_decode(
            messages.withColumn(
                "version", coalesce(*cases, lit(self.versions[0].schema_id))
            )
        )

    def _records(self, value: Column) -> Column:
        def decode_version(version: AvroFormat) -> Column:
            def to_merged_schema(record: Column) -> Column:
                values = {name: record[name] for name in version.field_types()}
                all_fields = self.field_types().items()
                return struct(
                    *(
                        values.get(name, lit(None)).cast(dtype).alias(name)
                        for name, dtype in all_fields
                    )
                )

            records = version._records(when(col("version") == version.schema_id, value))
            return transform(array_compact(records), to_merged_schema)

        return concat(*map(decode_version, self.versions))


def _has_spark_avro() -> bool:
    spark = SparkSession.getActiveSession()
    is_loadable = spark and spark._jvm.org.apache.spark.util.Utils.classIsLoadable
    return bool(
        is_loadable and is_loadable("org.apache.spark.sql.avro.AvroDataToCatalyst")
    )
