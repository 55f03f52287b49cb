"""Skew tests where one duplicated row is a third of the table: results stay complete and the hot key is split across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, raise_error, struct

from roadpulse.llm.crowds import number_hot_key_rows
from roadpulse.llm.jaccard_join import JaccardJoin, _group_into_blocks
from roadpulse.llm.mixing import Mixer
from roadpulse.llm.sharding import assign_shards, equal_weights
from roadpulse.llm.substring_dedup import deduplicate_substrings
from tests.llm.made_up import documents, sort_rows, generate_text, split_words

DUPLICATE_ROWS = [(7, generate_text(random.Random(7), 30), "a")] * 100
DISTINCT_ROWS = [
    (i, generate_text(random.Random(i), 30), "ab"[i % 2]) for i in range(100, 300)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, random.Random(0).sample(DUPLICATE_ROWS + DISTINCT_ROWS, 300)
    )


def test_numbers_only_hot_key_rows_and_treats_null_as_a_key(spark):
    rows = random.Random(1).sample(
        [
            *DUPLICATE_ROWS,
            *DISTINCT_ROWS,
            *DISTINCT_ROWS[:5],
            *((None, str(i), None) for i in range(20)),
        ],
        325,
    )
    docs = documents(spark, rows)
    numbered_df = number_hot_key_rows(docs, col("doc_id"), limit=10)
    actual = numbered_df.collect()
    assert numbered_df.columns == docs.columns
    assert sort_rows(row[:2] for row in actual) == sort_rows(row[:2] for row in rows)
    expected = [(7, copy) for copy in range(1, 101)] + [
        (None, copy) for copy in range(1, 21)
    ]
    assert sort_rows((row.doc_id, row.copy) for row in actual if row.copy) == sort_rows(
        expected
    )
    assert number_hot_key_rows(documents(spark, []), col("doc_id")).collect() == []


@pytest.mark.parametrize("weighted", [False, True])
def test_text_is_not_read_when_ids_rule_out_hot_keys(spark, weighted):
    raise_on_read = raise_error("the text was read").cast("string")
    docs = documents(spark, DISTINCT_ROWS).withColumn("text", raise_on_read)
    weight = length("text") if weighted else None
    numbered_df = number_hot_key_rows(
        docs, struct("doc_id", "text"), 10, weight, narrow_part=col("doc_id")
    )
    assert sort_rows(numbered_df.select("doc_id", "copy").collect()) == sort_rows(
        (row[0], None) for row in DISTINCT_ROWS
    )


def test_hot_key_rows_are_distributed_within_their_shard(docs):
    actual = assign_shards(docs, equal_weights(2), slices=16, crowd_rows=10).collect()
    [shard] = {row.shard for row in actual if row.doc_id == 7}
    shard_rows = sorted((row.slot, row.doc_id) for row in actual if row.shard == shard)
    assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
    hot_key_slots = [slot for slot, doc_id in shard_rows if doc_id == 7]
    assert len(hot_key_slots) == 100 and hot_key_slots[-1] - hot_key_slots[0] > 150


def test_hot_key_is_split_across_blocks_but_forms_one_component(docs):
    assert (
        max(
            row["count"]
            for row in _group_into_blocks(docs, 10, block_bytes=5_000).count().collect()
        )
        < 50
    )
    join = JaccardJoin(docs, block_bytes=5_000)
    membership_counts = Counter(
        (row.doc_id, row.component_id, row.component_size)
        for row in join.components().collect()
    )
    assert membership_counts == {(7, 7, 100): 100} | {
        (row[0], row[0], 1): 1 for row in DISTINCT_ROWS
    }


def test_hot_key_mixing_is_independent_of_partitioning(docs):
    def mix_documents(df):
        mixer = Mixer(df, crowd_rows=10)
        chunks_df = mixer.mix({"a": 7_500, "b": 1_500}, block_words=64)
        assert (
            chunks_df.filter("doc_id = 7").select("row_key").distinct().count() == 100
        )
        return mixer.documents(chunks_df).collect()

    actual = mix_documents(docs)
    assert Counter(row.source for row in actual for _ in split_words(row.text)) == {
        "a": 7_500,
        "b": 1_500,
    }
    assert sort_rows(actual) == sort_rows(mix_documents(docs.repartition(5)))


def test_substring_dedup_removes_same_passage_from_all_hot_key_rows(spark):
    passage = " ".join(split_words(DUPLICATE_ROWS[0][1])[:12])
    actual = deduplicate_substrings(
        documents(spark, [(1, passage), *DUPLICATE_ROWS, (9, DUPLICATE_ROWS[0][1])]),
        window_words=10,
    ).collect()
    assert Counter((row.doc_id, row.n_removed) for row in actual) == {
        (1, 0): 1,
        (7, 12): 100,
        (9, 30): 1,
    }
