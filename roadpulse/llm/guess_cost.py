"""Estimate a password's guessing cost from its minimum-cost segmentation into patterns that attackers try first.

Costs are in bits (log2 of the number of guesses), so segment costs are additive. The approach follows
Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Words commonly used in passwords and placeholders, in roughly descending order of frequency.
COMMON_WORDS = tuple("""
    password 123456 admin secret test changeme example none null true false your key token api default root user
    pass login welcome letmein master guest demo sample dummy placeholder redacted hidden required optional string
    value here insert enter replace empty undefined unknown missing invalid expired access private public server
    database local host service account change the my me new old foo bar abc hello world love iloveyou dragon
    monkey football baseball soccer sunshine princess shadow superman batman starwars trustno1 freedom whatever
    computer internet summer winter spring autumn flower cookie coffee cheese orange banana purple silver golden
    tiger hunter ranger killer magic ninja angel lucky happy money family correct horse battery staple
    """.split())

# US keyboard layout, unshifted and shifted. Each row is offset half a key to the right of the row above.
KEYBOARD = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"),
)

# Penalty for each additional segment: the cost of choosing one of five pattern types.
SEGMENT_BITS = math.log2(5)
MAX_REPEAT_UNIT_LENGTH = 16

_KEY_POSITIONS = {
    key: (row, 2 * column + row, shifted)
    for shifted, rows in enumerate(KEYBOARD)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_MIN_WALK_LENGTH = 3

# Normalises uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@431!0$57", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:(?:19|20)?\d\d)"
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_FULL_YEAR_PATTERN = re.compile(r"(?:19|20)\d\d", re.ASCII)
_YEARS, _DATE_LENGTHS = 200, range(4, 11)

# Character classes and their alphabet sizes for a brute-force search.
_ALPHABETS = (
    ("[a-z]", 26),
    ("[A-Z]", 26),
    ("[0-9]", 10),
    (r"[ -/:-@\[-`{-~]", 33),
    ("[^ -~]", 100),
)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    """Return the per-character cost of a brute-force search over the value's alphabet."""
    if not value.isdigit() and re.fullmatch("[0-9a-f]*|[0-9A-F]*", value):
        return 4.0
    return math.log2(
        sum(size for char_class, size in _ALPHABETS if re.search(char_class, value))
    )


class GuessCostEstimator:
    """Estimates guessing cost by matching ranked dictionary words, dates, repeats and keyboard walks."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(words, 1):
            self._words.setdefault(
                word.translate(_LEET_TRANSLATION), (rank, word.lower())
            )
        self._word_lengths = sorted({len(word) for word in words if word})

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of the value and the segmentation that achieves it, in linear time.

        Uses dynamic programming: ``min_cost[i]`` is the minimum cost of the first i characters. ``span_cost`` tracks
        the minimum for segmentations ending in a brute-force span, which the next character extends or restarts.
        """
        char_bits = bits_per_character(value)
        min_cost, last_segments = [0.0], []
        span_start, span_cost = 0, math.inf
        for end, matches in enumerate(self.patterns(value), 1):
            if min_cost[-1] + SEGMENT_BITS < span_cost:
                span_start = end - 1
                span_cost = min_cost[-1] + SEGMENT_BITS
            span_cost += char_bits
            candidates = [
                *matches,
                Segment("brute", span_start, end, (end - span_start) * char_bits),
            ]
            last_segments.append(
                min(
                    candidates,
                    key=lambda segment: min_cost[segment.start] + segment.bits,
                )
            )
            min_cost.append(
                min_cost[last_segments[-1].start]
                + last_segments[-1].bits
                + SEGMENT_BITS
            )
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return max(0.0, min_cost[-1] - SEGMENT_BITS), segments[::-1]

    def patterns(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, repeat and keyboard walk matches that end at each character."""
        matchers = (
            self._known_words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )
        return (
            [segment for matches in match_lists for segment in matches]
            for match_lists in zip(*matchers)
        )

    def _known_words(self, value: str) -> Iterator[list[Segment]]:
        """Yield the dictionary matches that end at each character.

        A match costs log2(rank), plus one bit per uppercase letter or leetspeak substitution. An all-uppercase
        word adds only one bit for case.
        """
        normalised = value.translate(_LEET_TRANSLATION)
        for end in range(1, len(value) + 1):
            matches = []
            for start in (
                end - length for length in self._word_lengths if length <= end
            ):
                if entry := self._words.get(normalised[start:end]):
                    (rank, word), original = entry, value[start:end]
                    case_bits = (
                        1 if original.isupper() else sum(map(str.isupper, original))
                    )
                    leet_bits = sum(a != b for a, b in zip(original.lower(), word))
                    matches.append(
                        Segment(
                            "word", start, end, math.log2(rank) + case_bits + leet_bits
                        )
                    )
            yield matches

    def _repeats(self, value: str) -> Iterator[list[Segment]]:
        """Yield the repeats that end at each character. The cost is that of the unit plus log2(repeat count)."""
        run_lengths = [0] * (MAX_REPEAT_UNIT_LENGTH + 1)
        unit_bits: dict[str, float] = {}
        for end in range(1, len(value) + 1):
            matches = []
            for period in range(1, min(end, MAX_REPEAT_UNIT_LENGTH + 1)):
                run_lengths[period] = (
                    run_lengths[period] + 1
                    if value[end - 1] == value[end - 1 - period]
                    else 0
                )
                if (repeat_count := 1 + run_lengths[period] // period) > 1:
                    if (unit := value[end - period : end]) not in unit_bits:
                        unit_bits[unit] = self.cheapest(unit)[0]
                    matches.append(
                        Segment(
                            "repeat",
                            end - repeat_count * period,
                            end,
                            unit_bits[unit] + math.log2(repeat_count),
                        )
                    )
            yield matches


def _match_dates(value: str) -> Iterator[list[Segment]]:
    """Yield the years and dates that end at each character.

    The search space covers two centuries, and separators add two bits.
    """
    for end in range(1, len(value) + 1):
        matches = []
        for start in (
            end - length
            for length in _DATE_LENGTHS
            if length <= end and value[end - 1].isdigit()
        ):
            if _FULL_YEAR_PATTERN.fullmatch(value, start, end):
                matches.append(Segment("date", start, end, math.log2(_YEARS)))
            elif date_match := _DATE_PATTERN.fullmatch(value, start, end):
                matches.append(
                    Segment(
                        "date",
                        start,
                        end,
                        math.log2(365 * _YEARS) + 2 * any(date_match.groups()),
                    )
                )
        yield matches


def _match_keyboard_walks(value: str) -> Iterator[list[Segment]]:
    """Yield the keyboard walks (runs of adjacent keys) that end at each character.

    The cost covers the starting key, the length, each change of direction and each change of shift state.
    """
    start = 0
    bits = 0.0
    prev_step = None
    prev_position = None
    for end, position in enumerate(map(_KEY_POSITIONS.get, value), 1):
        step = (
            (position[0] - prev_position[0], position[1] - prev_position[1])
            if position and prev_position
            else None
        )
        if step in _ADJACENT_KEY_OFFSETS:
            bits += (step != prev_step) * math.log2(len(_ADJACENT_KEY_OFFSETS)) + (
                position[2] != prev_position[2]
            )
        else:
            start = end - 1
            bits = math.log2(len(_KEY_POSITIONS))
        prev_step, prev_position = step, position
        yield (
            [Segment("walk", start, end, bits + math.log2(end - start))]
            if end - start >= _MIN_WALK_LENGTH
            else []
        )
