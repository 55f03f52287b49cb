import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadpulse.llm import queries
from roadpulse.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, i) for s in sizes for i in range(sizes[s])
    )


def test_rendezvous_hashing_respects_weights_and_minimises_reassignment(spark):
    weights = {0: 1, 1: 2, 5: 5, 6: 0}
    variants = (weights, weights | {7: 2}, weights | {1: 0})
    rows = (
        spark.range(40_000)
        .select(*(rendezvous_shard(col("id"), variant) for variant in variants))
        .collect()
    )
    assert Counter(row[0] for row in rows) == pytest.approx(
        {0: 5_000, 1: 10_000, 5: 25_000}, rel=0.05
    )
    assert Counter(
        after_add for before, after_add, _ in rows if after_add != before
    ) == pytest.approx({7: 8_000}, rel=0.05)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_sharding_assigns_contiguous_slots_and_preserves_columns_with_edge_cases_and_hot_key(
    spark, tmp_path
):
    rows = [
        *((i, "copy" if i % 3 else f"text {i}") for i in range(600)),
        *make_edge_case_rows(1000),
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, equal_weights(4), key="text", slices=40)
    actual = sharded_df.collect()
    assert sharded_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert len({(row.text, row.shard) for row in actual}) == len(
        {row[1] for row in rows}
    )
    assert_contiguous_slots(actual)

    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert assign_shards(documents(spark, []), equal_weights(3)).collect() == []
    for weights in ({}, {0: 0}, {0: 1, 1: -1}):
        with pytest.raises(ValueError):
            rendezvous_shard(col("doc_id"), weights)


def test_shard_report_on_sample_data_satisfies_invariants_without_python_udfs(
    spark, sample_dir
):
    report_df = queries.document_shards(spark, sample_dir)
    actual = report_df.collect()
    sample_data = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = zip(sample_data["doc_id"], map(str.encode, sample_data["text"]))
    assert {row[:3] for row in actual} == {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    }
    assert {row.shard for row in actual} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert_contiguous_slots(actual)
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
