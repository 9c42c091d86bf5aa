"""Test that BPE token ids match tiktoken's and decode to the original text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chatterlens.llm.byte_pairs import BytePairCodec, bpe_decode, bpe_encode
from chatterlens.llm.vocabularies import memoize_by_chunk, read_ranks
from tests.llm.brute_force import build_tiktoken_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoders(ranks_path):
    ranks = read_ranks(ranks_path)
    return memoize_by_chunk(BytePairCodec(ranks).encode), build_tiktoken_encoder(ranks)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab's1 .,\n\t  \x1cé日", max_size=25) | st.text(max_size=9)))
@example(["a\n\n", "b"])
def test_encoding_matches_tiktoken_for_arbitrary_texts(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_encoding_matches_tiktoken_for_every_tree_width(encoders):
    encode, reference_encode = encoders
    rng = random.Random(1)
    sizes = [*range(1, 70), 127, 128, 129, 255, 256, 257, 511, 512, 513, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in sizes
        for alphabet in ("a", "ab", "etnosü")
    ]
    assert encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


@pytest.mark.parametrize("length", [5, 301])
def test_merges_leftmost_pair_first_on_rank_ties(length):
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"aa": 256})
    assert codec.encode(pa.array([b"a" * length])).to_pylist() == [
        [256] * (length // 2) + [97]
    ]


def test_exact_vocabulary_match_encodes_without_merges():
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    assert codec.encode(pa.array([b"abc", b"abcd"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]


def test_round_trips_edge_case_long_and_duplicate_texts(spark, ranks_path, encoders):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 100_000),
        "=" * 30_000,
    ]
    df = with_conflicting_columns(documents(spark, texts), "ids")
    encoded = df.select("doc_id", bpe_encode("text", ranks_path).alias("ids"))
    result = sorted(
        encoded.withColumn("bytes", bpe_decode("ids", ranks_path)).collect()
    )
    assert [row.ids for row in result] == [encoders[1](text or "") for text in texts]
    assert [row.bytes.decode() for row in result] == [text or "" for text in texts]


def test_decode_skips_null_and_unknown_ids(spark, ranks_path):
    token_id = read_ranks(ranks_path)[b"a"]
    df = spark.createDataFrame(
        [(None,), ([token_id, None, -1, 10**6, token_id],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(bpe_decode("ids", ranks_path)).collect()] == [
        b"",
        b"aa",
    ]


def test_encoding_empty_table_returns_no_rows(spark, ranks_path):
    assert documents(spark, []).select(bpe_encode("text", ranks_path)).collect() == []
