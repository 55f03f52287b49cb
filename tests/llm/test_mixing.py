import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import queries
from roadpulse.llm.mixing import Mixer, Schedule, capped_targets, permute
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["big"] * 60 + ["Zed", "é", ""] * 8 + ["tiny"]
    edge_cases = [
        row for row in make_edge_case_rows(500) if len(row[1] or "") < 100_000
    ]
    return [
        *(
            (i, generate_text(rng, rng.randint(1, 200)), name)
            for i, name in enumerate(sources)
        ),
        (99, "", "hollow"),
        *edge_cases,
    ]


def test_capped_targets_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 2, "d": 1}
    assert capped_targets(sizes, weights, 1000, 3) == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}
    )


@settings(deadline=None)
@given(st.integers(1, 700), st.integers(0, 2**64 - 1))
def test_permute_returns_permutation_for_any_key(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))


def test_schedule_counts_vary_by_shard_and_sum_to_targets():
    schedule = Schedule(
        np.array([9000, 500, 0]), np.array([6000, 1490, 0]), 10, 50, seed=1
    )
    offsets, counts = map(np.array, zip(*map(schedule.counts, range(schedule.shards))))
    assert counts.sum(axis=0).tolist() == [600, 149, 0]
    assert counts.sum(axis=1).tolist() == [50] * 14 + [49]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 1 < counts[:, 1].std() < 6


def test_mix_meets_targets_and_blocks_preserve_document_words(spark, rows):
    mixer = Mixer(documents(spark, rows))
    assert list(mixer.sizes) == ["", "Zed", "big", "hollow", "tiny", "é", None]
    targets = queries.default_targets(mixer)
    pieces_df = mixer.mix(targets, block_words=32, blocks_per_shard=40)
    usage = mixer.usage(pieces_df, targets).collect()
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(row.taken <= 3 * row.size for row in usage)
    assert sum(row.taken for row in usage) == sum(map(round, targets.values()))

    mixed_docs = mixer.documents(pieces_df).collect()
    word_counts = Counter()
    for row in mixed_docs:
        word_counts[row.source] += len(split_words(row.text))
        assert row.n_chars == len(row.text)
    assert word_counts == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert [row.text for row in mixed_docs if row.source == "tiny"] == [rows[84][1]] * 3

    blocks = mixer.blocks(pieces_df).collect()
    assert sorted(40 * row.shard + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(split_words(row.text)) != 32 for row in blocks) <= 3 * len(targets)
    block_words, doc_words = (
        split_words(" ".join(row.text for row in records))
        for records in (blocks, mixed_docs)
    )
    assert sorted(block_words) == sorted(doc_words)


def test_mix_depends_on_seed_but_not_row_order(spark):
    rows = [
        *((i, "w " * (i % 50), "hot") for i in range(3000)),
        (5000, "w " * 200_000, "long"),
    ]

    def collect_usage(rows, seed):
        mixer = Mixer(documents(spark, rows), seed)
        targets = {"hot": 30_000, "long": 250_000}
        return sorted(mixer.usage(mixer.mix(targets, 64), targets).collect())

    baseline = collect_usage(rows, 0)
    assert baseline == collect_usage(rows[::-1], 0) != collect_usage(rows, 1)
    assert (sum(row.taken for row in baseline[:-1]), baseline[-1].taken) == (
        30_000,
        250_000,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_mix_samples_nothing_when_corpus_has_no_words(spark, rows):
    mixer = Mixer(documents(spark, rows))
    targets = queries.default_targets(mixer)
    assert sort_rows(mixer.usage(mixer.mix(targets), targets).collect()) == [
        (1, 0, 0, 0.0, 0)
    ] * len(rows)


def test_mixer_rejects_too_many_sources(spark, rows):
    with pytest.raises(ValueError, match="more than 3 sources"):
        Mixer(documents(spark, rows), max_sources=3)
