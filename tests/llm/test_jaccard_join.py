import random
from fractions import Fraction
from itertools import combinations

import pytest

from roadpulse.llm.jaccard_join import JaccardJoin
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_shingles(text, n):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + n])
        for start in range(max(1, len(words) - n + 1))
        if words
    }


def brute_force_jaccard_join(rows, n, threshold):
    """Return (id, shingle count, link count, row indices of its connected component) for each row."""
    shingle_sets, (numerator, denominator) = [
        make_shingles(text, n) for _, text in rows
    ], Fraction(str(threshold)).as_integer_ratio()
    components = [frozenset([i]) for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and denominator * len(a & b) >= numerator * (len(a) + len(b) - len(a & b)):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    return [
        (row[0], len(shingles), count, component)
        for row, shingles, count, component in zip(
            rows, shingle_sets, link_counts, components
        )
    ]


def min_doc_id(rows, component):
    return min((rows[i][0] for i in component if rows[i][0] is not None), default=None)


def expected_components(rows, reference_rows):
    return sort_rows(
        (doc_id, num_shingles, min_doc_id(rows, component), len(component))
        for doc_id, num_shingles, _, component in reference_rows
    )


@pytest.mark.parametrize(
    "n, threshold, tuning",
    [
        (3, 0.9, {}),
        (5, 0.8, {"block_bytes": 100_000, "fan_out": 3, "postings_per_lane": 4}),
    ],
)
def test_links_components_and_deduplication_match_brute_force(
    spark, n, threshold, tuning
):
    rng = random.Random(n)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 4)))
    texts = (
        [original] * 5
        + [apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(80)]
        + edit_chain
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)]
    texts += ["Two words", "two\tWORDS", "two", "Émile a b c d", "émile a b c d"]
    rows = [*zip(rng.sample(range(900), len(texts)), texts), *make_edge_case_rows(1000)]
    reference_rows = brute_force_jaccard_join(rows, n, threshold)
    docs = documents(spark, rows)
    join = JaccardJoin(docs, n, threshold, **tuning)
    assert sort_rows(join.components().collect()) == expected_components(
        rows, reference_rows
    )
    assert sort_rows(join.link_counts().collect()) == sort_rows(
        (row[0], row[2]) for row in reference_rows
    )
    deduplicated_df = join.keep_one()
    assert deduplicated_df.columns == docs.columns
    expected_ids = (
        [min_doc_id(rows, component)]
        for component in {row[3] for row in reference_rows}
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        expected_ids
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    join = JaccardJoin(documents(spark, rows), 1, 0.9)
    [link], set_id_by_doc = join.links().collect(), dict(
        join.members().select("doc_id", "set_id").collect()
    )
    assert ({link.a, link.b}, link.overlap, link.jaccard) == (
        {set_id_by_doc[1], set_id_by_doc[2]},
        9,
        0.9,
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    class CountingJaccardJoin(JaccardJoin):
        pairs = 0

        def _verified(self, candidates):
            self.pairs += (
                candidates.select("set_id", "other.set_id")
                .toDF("a", "b")
                .distinct()
                .count()
            )
            return super()._verified(candidates)

    rng = random.Random(0)
    original = generate_text(rng, 200)
    join = CountingJaccardJoin(
        documents(
            spark, [(i, apply_random_edits(rng, original, 1)) for i in range(600)]
        )
    )
    assert {row.component_id for row in join.components().collect()} == {0}
    assert join.pairs < 10 * 600


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
