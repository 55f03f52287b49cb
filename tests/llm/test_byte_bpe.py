import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from roadpulse.llm import queries
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.default_vocabulary(spark)


def test_ids_offsets_and_round_trips_match_reference_tokenizers(
    spark, vocabulary, by_ranks
):
    # Synthetic texts built from random combinations of edge-case characters.
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00\x85\xa0  　aàZ9'.é中😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
        "=" * 40,
    ]
    rng = random.Random(0)
    rows = [
        *(
            (i, "".join(rng.choices(fragments, k=rng.randrange(40))))
            for i in range(1500)
        ),
        *make_edge_case_rows(2000),
    ]
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    hf_tokenizer.encode_special_tokens = True
    actual = (
        vocabulary.decode(
            vocabulary.with_offsets(vocabulary.encode(documents(spark, rows)))
        )
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == by_ranks.encode_ordinary(text)
        assert [
            (span["start"], span["end"]) for span in row["offsets"]
        ] == hf_tokenizer.encode(text).offsets
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, by_ranks
):
    ids = by_ranks.encode_ordinary("a😀")
    cases = [(ids,), (ids[:-1],), (ids[-1:],), ([ids[0], None, -1, 10**6],), (None,)]
    complete, head, tail, unknown, null = vocabulary.decode(
        spark.createDataFrame(cases, "token_ids array<int>")
    ).collect()
    assert [row.decoded_text for row in (complete, head, tail, null)] == [
        "a😀",
        "a�",
        "�",
        "",
    ]
    assert head.decoded_bytes + tail.decoded_bytes == complete.decoded_bytes
    assert unknown.decoded_text == "a" + 3 * "�"


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_input_produces_no_tokens(spark, vocabulary, rows):
    actual_df = vocabulary.decode(
        vocabulary.with_offsets(vocabulary.encode(documents(spark, rows)))
    )
    assert sort_rows(
        actual_df.select("token_ids", "offsets", "decoded_text").collect()
    ) == [([], [], "")] * len(rows)


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_dir, by_ranks):
    def build_expected_row(row):
        ids = by_ranks.encode_ordinary(row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = map(
        build_expected_row, pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )
    assert sort_rows(
        queries.token_round_trip(spark, sample_dir).collect()
    ) == sort_rows(expected)
