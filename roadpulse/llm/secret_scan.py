"""Detect and redact credentials in text.

Three patterns are always reported: a credential assignment (``assign``), a cloud access key id (``access``) and a
long hexadecimal string (``hex``). Values in a wider range of credential contexts are scored by estimated guessing
cost: placeholders and trivially guessable values are ignored, and the rest are classified as ``weak`` or ``strong``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from roadpulse.llm import corpus
from roadpulse.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from roadpulse.llm.tasks import buffered_arrow_udf

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "weak", "strong")


@dataclass(frozen=True)
class Rule:
    """A regex whose last matched group captures the value, and the minimum length of that value."""

    pattern: str
    shortest: int

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Return (match start, value start, value end) for each match whose value meets the minimum length."""
        offsets = (
            (match.start(), *match.span(match.lastindex))
            for match in re.finditer(self.pattern, text, re.ASCII)
        )
        return [
            (start, value_start, end)
            for start, value_start, end in offsets
            if end - value_start >= self.shortest
        ]


_PATTERN_RULES = {
    "assign": Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": Rule(r"(AKIA[A-Z0-9]+)", 20),
    "hex": Rule(r"([0-9a-f]{24,})", 24),
}

_CREDENTIAL_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_CONTEXT_RULES = (
    Rule(
        rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;]+))""",
        4,
    ),
    # In prose, require a digit or symbol to avoid false positives such as "the password is incorrect".
    Rule(
        r"""(?i:pass(?:word|phrase|code) (?:is|was)):? ["']?([A-Za-z]*[0-9@#$%&*_][^\s"',;.]*)""",
        4,
    ),
    Rule(r"(?i:authorization: (?:bearer|basic)) ([A-Za-z0-9+/_.~=-]+)", 8),
    Rule(r"://[^\s/:@]+:([^\s/@]+)@", 4),
)
_ANY_RULE_PATTERN = "|".join(
    rule.pattern for rule in (*_PATTERN_RULES.values(), *_CONTEXT_RULES)
)

# Variables, templates and function calls reference a secret without containing its value.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{|\$\(|\$[A-Z_]+$|\{|<.*>$|%\(|\[[A-Z]+\]|[A-Za-z_][\w.]*(?:\(.*\)|[(\[])$"
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "bits": pa.float64(),
    "made_of": pa.string(),
    "value_start": pa.int32(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Scanner:
    """Secret scanner. ``weak_bits`` and ``strong_bits`` are inclusive thresholds for values in credential contexts."""

    def __init__(
        self,
        words: Sequence[str] = COMMON_WORDS,
        weak_bits: float = 12.0,
        strong_bits: float = 50.0,
    ) -> None:
        self._guesser = GuessCostEstimator(words)
        self._weak_bits = weak_bits
        self._strong_bits = strong_bits

    def scan(self, text: str) -> list[tuple]:
        """Return the secret spans in the text, with the same fields and ordering as ``find_secrets``."""
        spans = [
            (kind, *span)
            for kind, rule in _PATTERN_RULES.items()
            for span in rule.spans(text)
        ]
        value_spans = {
            (start, end)
            for rule in _CONTEXT_RULES
            for _, start, end in rule.spans(text)
        }
        context_spans = [
            span for span in value_spans if not _PLACEHOLDER_PATTERN.match(text, *span)
        ]
        costs = {}
        for value in {text[start:end] for *_, start, end in (*spans, *context_spans)}:
            bits, segments = self._guesser.cheapest(value)
            costs[value] = bits, "+".join(segment.pattern for segment in segments)
        for start, end in context_spans:
            if (bits := costs[text[start:end]][0]) >= self._weak_bits:
                spans.append(
                    (
                        "strong" if bits >= self._strong_bits else "weak",
                        start,
                        start,
                        end,
                    )
                )
        findings = [
            (kind, start, end, *costs[text[value_start:end]], value_start)
            for kind, start, value_start, end in spans
        ]
        return sorted(
            findings, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
        )

    def redact(self, text: str, marker: str) -> str:
        """Replace secret values with ``marker``, merging overlapping or adjacent values into one replacement."""
        parts, redacted_end = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, *_, value_start in self.scan(text)
        ):
            if not parts or start > redacted_end:
                parts.append(text[redacted_end:start])
            redacted_end = max(redacted_end, end)
        return marker.join([*parts, text[redacted_end:]])


DEFAULT_SCANNER = Scanner()


def find_secrets(docs: DataFrame, scanner: Scanner = DEFAULT_SCANNER) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, ordered by start, then kind, then end.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the value's guessing cost in
    ``bits``, and the patterns behind that estimate in ``made_of``. The value begins at ``value_start``: after the
    name in an assignment, and at ``start`` otherwise. Spans of different kinds may overlap. Null and empty texts
    have no spans. Rows are scanned independently, so duplicate rows and null ids get no special handling.
    """

    @arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(scanner.scan, texts, otherwise=[]), _SPAN_LIST_TYPE
        )

    corpus.configure_session(docs.sparkSession)
    return docs.withColumn("secrets", scan_texts(make_valid_utf8(corpus.text())))


def redact_secrets(
    docs: DataFrame, scanner: Scanner = DEFAULT_SCANNER, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the values ``find_secrets`` detects with ``marker``. Other rows, including null texts, are unchanged."""

    @buffered_arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(
                lambda text: scanner.redact(text, marker), texts, otherwise=None
            ),
            pa.string(),
        )

    corpus.configure_session(docs.sparkSession)
    return corpus.with_text(
        docs, coalesce(redact_texts(make_valid_utf8(corpus.text())), "text")
    )


def _map_candidate_texts(
    func: Callable[[str], object], texts: pa.Array, otherwise: object
) -> list:
    """Apply ``func`` to texts matching any rule, prefiltered in one Arrow regex pass. The rest get ``otherwise``."""
    results = [otherwise] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY_RULE_PATTERN)):
        results[row] = func(texts[row].as_py())
    return results
