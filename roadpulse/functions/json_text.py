"""Strict JSON expressions.

Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in
a JSON array forces them to consume the entire input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
)


def _wrap_in_json_array(text: Column) -> Column:
    return concat(lit("["), text, lit(",null]"))


def parse_object(text: Column, schema: str) -> Column:
    """Return an array containing the parsed struct, or an empty array unless the text is exactly one JSON object.

    A field with the wrong type becomes null without affecting the others. Exploding the result
    parses each input once and drops malformed rows.
    """
    values = from_json(
        _wrap_in_json_array(text),
        f"array<struct<{schema}>>",
        {"allowSingleQuotes": "false"},
    )
    valid = F.filter(
        array(values), lambda parsed: (size(parsed) == 2) & get(parsed, 0).isNotNull()
    )
    return transform(valid, lambda parsed: parsed[0])


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return size(
        try_parse_json(_wrap_in_json_array(text)).try_cast("array<variant>")
    ).eqNullSafe(2)


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, including the surrounding quotes."""
    json_array = to_json(array(text))
    return substring(json_array, 2, length(json_array) - 2)
