"""Small corpora that are made up for the tests, and plain ways to work out what the operators should return."""

import random
import re

from tests.made_up import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """row row_key size score strength predicted secrets spans shard slot slice draw token_ids offsets
    decoded_bytes variant start length content address label turn group set_id new_text passage offset rank
    copy key part serial weight""".split()

_SYLLABLES = "ba co de fi ga ho ki lu me no pa ri so tu ve zé ñu ör".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return (
        "".join(
            word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
        ).rstrip(",. \n")
        + "."
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return (id, text) rows with null, empty, blank, tiny, very long or oddly spaced text, and null or duplicate ids."""
    long_text = generate_text(random.Random(first_id), 120_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "a\x00 a  b c 😀 İ",
        "y" * 70_000,
        long_text,
        "zz " * 300,
    ]
    duplicate_row = (first_id + 100, generate_text(random.Random(1), 60))
    conflicting_rows = [
        (first_id + 101, generate_text(random.Random(seed), 60)) for seed in (2, 3)
    ]
    null_id_rows = [
        (None, generate_text(random.Random(4), 60)),
        (None, duplicate_row[1]),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *conflicting_rows,
        *null_id_rows,
    ]


def documents(spark, rows, add_conflicting_columns=True):
    """Create a DataFrame from (id, text[, source[, lang]]) tuples, adding CONFLICTING_COLUMNS by default."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    document_rows = [
        (doc_id, text, lang, source, text and len(text) or None)
        for doc_id, text, source, lang in padded_rows
    ]
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    ]
    return (
        table(spark, document_rows, DOCUMENT_SCHEMA)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
