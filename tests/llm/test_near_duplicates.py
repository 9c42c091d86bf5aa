"""Tests that the LSH forest finds the same near-duplicate groups as an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from chatterlens.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    random_words,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_rows(texts):
    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force.connected_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b)
    )
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    base_words, chain_words, boilerplate = (
        random_words(rng, count) for count in (120, 400, 100)
    )

    def make_variant(num_edits):
        positions = rng.sample(range(120), num_edits)
        return " ".join(
            random_text(rng, 1) if i in positions else word
            for i, word in enumerate(base_words)
        )

    variants = [make_variant(rng.randint(0, 3)) for _ in range(120)]
    chained_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    boilerplate_texts = [
        " ".join(boilerplate) + " " + random_text(rng, rng.randint(5, 30))
        for _ in range(60)
    ]
    borderline_words = random_words(rng, 24)
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/20 is below it.
    borderline_texts = [
        " ".join(borderline_words),
        " ".join(borderline_words[:21]),
        " ".join(borderline_words[4:]),
    ]
    short_texts = ["a b", "A\tb ", "a b c", "É", "é", "x " * 50, "x " * 9]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *chained_texts,
        *boilerplate_texts,
        *borderline_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark, corpus):
    components_df = near_duplicate_components(documents(spark, corpus), 0.85)
    assert sorted(components_df.collect()) == expected_rows(corpus)


def test_oversized_regions_and_tiling_preserve_components(
    spark, corpus, tiny_tiles, large_table_joins
):
    components_df = near_duplicate_components(
        documents(spark, corpus), 0.85, region_size=5
    )
    assert sorted(components_df.collect()) == expected_rows(corpus)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rng = random.Random(12)
    prefix = random_text(rng, 60_000)
    suffix = random_text(rng, 60_000)
    retained_rows = [
        (-3, f"{prefix} {suffix}"),
        (2, f"{prefix} {random_text(rng, 60_000)}"),
        (4, None),
        (5, "b"),
    ]
    dropped_rows = [
        (7, f"{prefix} and {suffix}"),
        (5, "a"),
        (5, None),
        (4, None),
        (None, "no id"),
    ]
    corpus_df = make_df(
        spark, retained_rows + dropped_rows, "doc_id bigint, text string"
    )
    extra_columns = ("node", "kept", "row", "count", "_salt")
    result_df = drop_near_duplicates(
        with_conflicting_columns(corpus_df, *extra_columns)
    )
    assert result_df.columns == ["doc_id", "text", *extra_columns]
    assert sorted(result_df.collect()) == [row + ("mine",) * 5 for row in retained_rows]


def test_empty_input_has_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
