"""Tests that the suffix automaton finds the same n-grams as a brute-force search."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def split_into_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(text, items, min_words, min_coverage):
    words = split_into_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_into_words(item))
        for item_id, item in items
        if split_into_words(item)
    ):
        size = min(min_words, math.ceil(min_coverage * len(item)))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_tracks_longest_match(items, text):
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0 or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in SuffixAutomaton(items).matches(text)] == expected


@pytest.mark.parametrize(
    "min_words, min_coverage, shard_bytes",
    [(10, 1.0, 10**6), (6, 0.75, 10**6), (7, 1.0, 300)],
)
def test_find_contamination_matches_brute_force(
    spark, min_words, min_coverage, shard_bytes
):
    rng = random.Random(3)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n"]) for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(4, 16))) for item_id in range(5, 25)]
    items += [
        (1, None),
        (2, "..."),
        (None, "o clock"),
        (3, "END"),
        (3, "c d e"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(0, 80)) for _ in range(80)),
        items[3][1],
    ]
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, min_words, min_coverage, shard_bytes
    )
    actual = [tuple(row.contamination)[:3] for row in sorted(result_df.collect())]
    assert actual == [
        brute_force_search(text, items, min_words, min_coverage) for text in texts
    ]


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    rng = random.Random(4)
    item = random_text(rng, 15)
    prefix = "é " + random_text(rng, 200_000)
    suffix = random_text(rng, 30)
    nine_words = " ".join(item.split()[:9])
    contaminated = f"{prefix} [{item.upper()}] {suffix}"
    rows = [
        (1, contaminated),
        (1, contaminated),
        (2, item),
        (None, nine_words),
        (3, None),
        (4, ""),
    ]
    corpus_df = make_df(spark, rows, "doc_id bigint, text string")
    corpus_df = with_conflicting_columns(corpus_df, "found", "digest", "contamination")
    cleaned_df = decontaminate(corpus_df, make_df(spark, [(1, item)], ITEM_SCHEMA))
    expected = [(1, f"{prefix} [] {suffix}")] * 2 + rows[3:]
    assert [tuple(row) for row in cleaned_df.collect()] == [
        row + ("mine",) * 3 for row in expected
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    corpus_df = documents(spark, ["x a b", "c x", "a b c", "a b c"]).coalesce(1)
    result = find_contamination(
        corpus_df, make_df(spark, [(1, "a b c")], ITEM_SCHEMA)
    ).collect()
    assert [row.contamination.spans for row in result] == [[], [], [(0, 5)], [(0, 5)]]


def test_empty_inputs_produce_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert result_df.first().contamination == (2, 0, [], [])
    assert (
        decontaminate(
            documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
