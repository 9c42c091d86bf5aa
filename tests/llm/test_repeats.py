"""Tests that suffix sorting removes the same bytes as a brute-force sliding-window count."""

from __future__ import annotations

import random
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.repeats import bucket_pointers, remove_repeats
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"abababab", b"aaaaaaaaaaa"])),
    st.integers(8, 40),
)
def test_bucket_pointers_match_sorted_suffix_ranks(parts, depth):
    data = b"".join(parts)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    sorted_prefixes = sorted(prefixes)
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    assert pointers.tolist() == [
        bisect_left(sorted_prefixes, prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(12, 10**6), (48, 10**6), (48, 300)]
)
def test_dense_repeats_match_brute_force(
    spark, large_table_joins, length, max_anchor_bytes
):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("abé", k=rng.randint(1, length))) for _ in range(12)]
    blocks += ["a" * length, "ab" * length]
    texts = [
        "".join(rng.choices(blocks, k=rng.randint(0, 12))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeats(documents(spark, texts), length, max_anchor_bytes)
    assert sorted(result_df.collect()) == remove_duplicate_spans(texts, length)


def test_removes_repeats_at_length_threshold_and_in_long_texts(spark):
    rng = random.Random(17)
    at_threshold, below_threshold, embedded, split_passage = (
        random_text(rng, 200)[:size] for size in (400, 399, 900, 600)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_passage[:300],
        split_passage[300:],
    ]
    texts += [
        split_passage,
        "z" * 400,
        "y" * 401,
        "=-" * 50_000,
        f"{at_threshold}{embedded}",
    ]
    texts += [
        f"{random_text(rng, 9_300)[:65_300]}{embedded}{random_text(rng, 20_000)}{embedded}"
    ]
    result = sorted(remove_repeats(documents(spark, texts)).collect())
    assert result == remove_duplicate_spans(texts, 400)
    assert [len(row.spans) for row in result] == [1, 1, 0, 0, 0, 0, 0, 0, 1, 1, 1, 2]


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (1, "one text, twice"),
        (1, "one text, twice"),
        (None, "one text, twice"),
        (2, None),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id int, text string"), "data", "piece"
    )
    expected = [(1, 15, [], b"one text, twice"), (2, 0, [], b"")]
    assert sorted(remove_repeats(corpus_df, length=8).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
