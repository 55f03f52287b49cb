import random
from collections import Counter

import corpus_pipeline
from roadpulse.llm.corpus import DOCUMENT_COLUMNS
from roadpulse.llm.mixing import capped_targets
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def count_words_by_source(rows):
    return Counter(row.source for row in rows for _ in split_words(row.text))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (i, generate_text(rng, rng.randint(40, 300)), "abb"[i % 3]) for i in range(150)
    ]
    # The low-quality documents and the password are synthetic test data.
    low_quality_rows = [
        (i, "### ".join(split_words(generate_text(rng, 100))), "a")
        for i in range(200, 240)
    ]
    original = generate_text(rng, 250)
    injected_rows = [
        (300, original),
        (301, original),
        (302, apply_random_edits(rng, original, 1)),
    ]
    injected_rows.append((303, f"{clean_rows[0][1][:99]} pwd=Zq8x3Lw"))
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in low_quality_rows
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = documents(
        spark,
        [*clean_rows, *low_quality_rows, *injected_rows, *make_edge_case_rows(1000)],
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        result_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            name == "tokens"
            or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
        )
        outputs[name], docs_df = result_df.collect(), result_df.selectExpr(
            "*", "1 AS secrets", "1 AS row", "1 AS tokens"
        )
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["quality"].keys() & range(1000) == {
        row[0] for row in clean_rows + injected_rows
    }
    assert (id_counts["quality"] - id_counts["near_copies"]).keys() & range(1000) == {
        301,
        302,
    }
    assert (id_counts["quality"][1100], id_counts["near_copies"][1100]) == (2, 1)
    [redacted] = set(outputs["secrets"]) - set(outputs["near_copies"])
    assert (redacted.doc_id, redacted.text[99:], redacted.n_chars) == (
        303,
        " pwd=[SECRET]",
        len(redacted.text),
    )
    assert id_counts["secrets"] == id_counts["near_copies"]
    sizes = count_words_by_source(outputs["secrets"])
    targets = capped_targets(
        sizes, {"a": 1, "b": 2, None: 3}, sizes.total(), max_epochs=3
    )
    assert (
        count_words_by_source(outputs["mixing"])
        == {source: round(target) for source, target in targets.items()}
        != sizes
    )
    assert id_counts["tokens"] == id_counts["mixing"]
    assert all(
        row.round_trip and 4 * row.n_tokens == len(row.token_ids)
        for row in outputs["tokens"]
    )


def test_null_and_blank_texts_are_dropped_only_by_mixing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents(spark, [(1, None), (2, ""), (3, " "), (None, None)])
    results = [
        stage(spark, docs_df, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert list(map(len, results)) == [4, 4, 4, 0, 4]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
