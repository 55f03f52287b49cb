"""Every password, key and token in this file is made up for the tests."""

import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import queries
from roadpulse.llm.guess_cost import (
    SEGMENT_BITS,
    GuessCostEstimator,
    bits_per_character,
)
from roadpulse.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows

GUESSER = GuessCostEstimator()
PASSWORD_PARTS = ["pass", "word", "1987", "asdf", "xx", "Q", "7", "é", "12/03/"]
ACCESS_KEY = "AKIA" + "MADEUP7" * 3


@pytest.mark.parametrize(
    "value, parts",
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("dragon31.12.1999", [("word", "dragon"), ("date", "31.12.1999")]),
        (
            "zxcvbnm,summer2019",
            [("walk", "zxcvbnm,"), ("word", "summer"), ("date", "2019")],
        ),
        ("k7Qk7Qk7Qmonkey", [("repeat", "k7Qk7Qk7Q"), ("word", "monkey")]),
        ("Xm9qTz4Lsecret", [("brute", "Xm9qTz4L"), ("word", "secret")]),
        ("", []),
    ],
)
def test_segments_passwords_by_pattern(value, parts):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in GUESSER.cheapest(value)[1]
    ] == parts


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_PARTS), min_size=1, max_size=6))
def test_segmentation_has_minimum_guess_cost(parts):
    value = "".join(parts)
    matches = [
        segment
        for matches_at_end in GUESSER.patterns(value)
        for segment in matches_at_end
    ]

    @cache
    def min_suffix_cost(start):
        spans = [
            (end, (end - start) * bits_per_character(value))
            for end in range(start + 1, len(value) + 1)
        ]
        spans += [(match.end, match.bits) for match in matches if match.start == start]
        return min(
            (bits + SEGMENT_BITS + min_suffix_cost(end) for end, bits in spans),
            default=0,
        )

    bits, segments = GUESSER.cheapest(value)
    assert bits == pytest.approx(min_suffix_cost(0) - SEGMENT_BITS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_guess_cost_detects_credentials_and_ignores_placeholders(spark):
    cases = {
        "😀 pwd: 'Xm9!qTz4#Lw2$b' ok": (["strong"], "😀 pwd: '[SECRET]' ok"),
        "my password is dragon1987.": (["weak"], "my password is [SECRET]."),
        "db://ann:k3Jq8zW@host": (["weak"], "db://ann:[SECRET]@host"),
        f"token={ACCESS_KEY} and {'9f' * 12}": (
            ["assign", "access", "strong", "hex"],
            "token=[SECRET] and [SECRET]",
        ),
        "password=changeme": (["assign"], "password=[SECRET]"),
    }
    non_secrets = [
        "pwd=changeme pwd=xxxxxxxx pwd=${DB_PWD}",
        "the password is incorrect",
        "password=[SECRET]",
        "",
        None,
    ]
    cases |= {text: ([], text) for text in non_secrets}
    docs_df = documents(spark, list(enumerate(cases)))
    results = zip(
        find_secrets(docs_df).select("text", "secrets.kind").collect(),
        redact_secrets(docs_df).collect(),
    )
    assert {
        text: (kinds, redacted.text) for (text, kinds), redacted in results
    } == cases


def test_pattern_based_spans_match_reference_regexes(spark, tmp_path):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }

    def build_expected_row(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in patterns)
        return doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()

    parts = [
        "Token=",
        "token",
        "API_key",
        "ſecret",
        "passwd",
        *"=:'\"  \n😀é",
        "AKIA",
        "MADEUP77",
        "0123456789ab",
        "x",
    ]
    rng = random.Random(0)
    rows = [
        *((i, "".join(rng.choices(parts, k=30))) for i in range(1500)),
        *make_edge_case_rows(2000),
    ]
    rows.append((3000, "token=" + "c4" * 20_000))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert all(row.spans.count("assign") == row.n_assign for row in actual)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    docs_df = documents(
        spark, [(1, "😀 Token = 'aaaaaa' token=aaa"), (2, "0" * 24 + "api_key=aaaaaa")]
    )
    spans = [
        [(s.kind, s.start, s.value_start, s.end) for s in row.secrets]
        for row in find_secrets(docs_df).collect()
    ]
    assert spans == [
        [("assign", 2, 11, 17)],
        [("hex", 0, 0, 25), ("assign", 24, 32, 38)],
    ]
    redacted = [row.text for row in redact_secrets(docs_df).collect()]
    assert redacted == ["😀 Token = '[SECRET]' token=aaa", "[SECRET]pi_key=[SECRET]"]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
