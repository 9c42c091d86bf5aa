"""Tests that each corpus pipeline stage handles its target records and leaves others unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from chatterlens.llm.vocabularies import read_ranks
from chatterlens.sources.tables import table_path
from tests.llm.brute_force import build_tiktoken_encoder
from tests.llm.samples import (
    make_df,
    random_text,
    random_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(25)
ITEM, FOOTER, OWN, LONG = (random_text(RNG, count) for count in (14, 12, 30, 50_000))
WORDS = random_words(RNG, 200)


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


def corpus(spark, *rows):
    return make_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_only_clean_text_is_encoded(spark, folder, ranks_path):
    original_text = f"{wrap_words(WORDS, 20)}\n{FOOTER}"
    corpus_df = corpus(
        spark,
        (1, original_text, "xx"),
        (1, original_text, "xx"),
        (2, f"{FOOTER}!\n{OWN}", None),
        (3, original_text, "xx"),
        # Same words with different line breaks, so only shingle matching detects the duplicate.
        (4, wrap_words(WORDS, 33), "xx"),
        (5, f"{random_text(RNG, 80)} {ITEM} {random_text(RNG, 80)}", "xx"),
        (6, LONG, "xx"),
        (7, "12 34", "xx"),
        (8, None, None),
        (9, "", "xx"),
        (None, "no id", "xx"),
    )
    corpus_df.write.parquet(table_path(folder, "documents"))
    encode = build_tiktoken_encoder(read_ranks(ranks_path))
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == [
        (doc_id, len(encode(text)), encode(text), True)
        for doc_id, text in [(1, original_text), (2, OWN), (6, LONG)]
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_documents_and_schema(spark, folder, stage):
    rows = [(1, OWN, None, None, len(OWN)), (2, FOOTER, None, "web", len(FOOTER))]
    extra_columns = (
        "found",
        "lines",
        "row",
        "kept",
        "node",
        "rank",
        "count",
        "digest",
        "a.b c",
    )
    corpus_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), *extra_columns
    )
    result_df = stage(spark, corpus_df, folder)
    assert result_df.dtypes == corpus_df.dtypes
    assert sorted(result_df.collect()) == sorted(corpus_df.collect())


def test_language_stage_drops_gibberish_and_unknown_languages(spark, folder):
    # The languages and the gibberish are synthetic.
    rng = random.Random(26)
    latin = "aeilnrst"
    cyrillic = "абвгдеко"
    corpus_df = corpus(
        spark,
        (1, random_text(rng, 3_000, latin), "aa"),
        (2, random_text(rng, 3_000, cyrillic), "bb"),
        (3, random_text(rng, 40, latin), None),
        (4, random_text(rng, 1, cyrillic), None),
        (5, f"{random_text(rng, 80, latin)} {random_text(rng, 20, cyrillic)}", None),
        (6, random_text(rng, 40, "αβγδεζηθ"), None),
        (7, random_text(rng, 40, "aeoukmpy"), None),
        (8, "qwfp zxcv hjkd " * 10, None),
    )
    identified_df = corpus_pipeline.keep_identified(spark, corpus_df, folder).select(
        "doc_id", "lang"
    )
    assert sorted(identified_df.collect()) == [
        (1, "aa"),
        (2, "bb"),
        (3, "aa"),
        (4, "bb"),
        (5, "aa"),
    ]


def test_encode_stage_treats_null_text_as_empty(spark, folder):
    corpus_df = with_conflicting_columns(
        corpus(spark, (None, None, None)), "token_ids", "bytes"
    )
    assert corpus_pipeline.encode(spark, corpus_df, folder).collect() == [
        (None, 0, [], True)
    ]


def test_empty_corpus_returns_no_rows(spark, folder):
    corpus(spark).write.parquet(table_path(folder, "documents"))
    assert corpus_pipeline.run(spark, folder).collect() == []
