import random

import pytest

from roadpulse.llm.substring_dedup import deduplicate_substrings, find_duplicate_spans
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_dedup(rows, k):
    def iter_ngrams(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return (
            (tuple(words[pos : pos + k]), (doc_id, pos))
            for pos in range(len(words) - k + 1)
        )

    first_occurrence = {}
    for row in rows:
        for ngram, loc in iter_ngrams(*row):
            first_occurrence[ngram] = min(first_occurrence.get(ngram, loc), loc)
    for doc_id, text in rows:
        removed = {
            loc[1] + i
            for ngram, loc in iter_ngrams(doc_id, text)
            if first_occurrence[ngram] < loc
            for i in range(k)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def run_substring_dedup(spark, rows, k, **options):
    return sort_rows(
        deduplicate_substrings(documents(spark, rows), k, **options)
        .drop("removed")
        .collect()
    )


def test_dedup_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(0)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 70)
    texts = [original] * 4 + [
        apply_random_edits(rng, original, num_edits) for num_edits in (1, 3, 9, 27)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(1, 90))} {passage}\n{generate_text(rng, 30)}"
        for _ in range(30)
    ]
    texts += [
        f"{passage} {passage}",
        passage.replace(" ", " \t\n"),
        passage.upper(),
        " ".join(split_words(passage)[:19]),
    ]
    rows = [
        *zip(rng.sample(range(-50, 2**40), len(texts)), texts),
        (-(2**63), passage),
        *make_edge_case_rows(1000),
    ]
    assert run_substring_dedup(spark, rows, 20, block_bytes=20_000) == sort_rows(
        brute_force_dedup(rows, 20)
    )


@pytest.mark.parametrize("k", [1, 5])
def test_dedup_matches_brute_force_with_fingerprint_collisions_and_multiple_shuffles(
    spark, k
):
    rng = random.Random(k)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("abcde", k=rng.randrange(150))))
        for _ in range(40)
    ]
    actual = run_substring_dedup(
        spark, rows, k, block_bytes=500, fingerprint_bits=3, fan_out=3
    )
    assert actual == sort_rows(brute_force_dedup(rows, k))


def test_duplicate_passage_yields_single_span_with_source_position(spark):
    passage = " ".join(f"w{i}" for i in range(200))
    docs_df = documents(spark, [(1, f"a b c {passage} d"), (2, f"e {passage} f g")])
    assert sort_rows(
        find_duplicate_spans(docs_df, 20, block_bytes=100).drop("variant").collect()
    ) == [(2, 1, 200, 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 20) == []
