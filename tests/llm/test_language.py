"""Tests for the segmentation lattice and for language identification on synthetic languages."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from chatterlens.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    train_language_model,
)
from tests.llm.samples import documents, make_df, random_text, with_conflicting_columns

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab", b"bbbb"]
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeiklmnsü", "cc": "абвгде"}
LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def identify(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(model.identify("text")).collect()
    ]


def test_forward_backward_matches_enumerated_segmentations():
    rng = random.Random(5)
    words = [
        "".join(rng.choices("ab", k=rng.randint(1, 11))).encode() for _ in range(60)
    ]
    probabilities = np.random.default_rng(5).dirichlet(np.ones(7))
    word_counts = np.arange(1, 61)
    likelihoods, piece_counts = [], np.zeros(7)
    for word, count in zip(words, word_counts):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(weight for _, weight in segmentations))
        for piece_ids, weight in segmentations:
            np.add.at(piece_counts, piece_ids, count * weight / likelihoods[-1])
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(
        list(map(math.log, likelihoods))
    )
    assert lattice.expected_counts(probabilities, word_counts) == pytest.approx(
        piece_counts
    )


@pytest.fixture(scope="module")
def model(spark, ranks_path):
    rng = random.Random(6)
    langs = list(ALPHABETS) * 30
    rows = [
        (doc_id, lang, random_text(rng, 40, ALPHABETS[lang]))
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, "dd", "a"),
        (100, None, "a"),
        (101, "ee", None),
        (102, "ff", "1"),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, rows, LABELLED_SCHEMA), "word", "count", "rank"
    )
    return train_language_model(corpus_df, ranks_path, max_documents_per_language=20)


def test_training_skips_rows_missing_id_language_or_letters(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.probabilities.sum(axis=1) == pytest.approx(1)


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(7)
    langs = list(ALPHABETS) * 20
    predictions = identify(
        spark, model, [random_text(rng, 8, ALPHABETS[lang]).upper() for lang in langs]
    )
    assert [row.lang for row in predictions] == langs
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_long_texts_are_classified_on_full_content(spark, model):
    rng = random.Random(8)
    mixed_text = (
        random_text(rng, 20_000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 60_000, ALPHABETS["cc"])
    )
    long_word = "".join(rng.choices(ALPHABETS["bb"], k=200_000))
    predictions = identify(spark, model, [mixed_text, long_word, "𠀀" * 5_000])
    assert [row.lang for row in predictions[:2]] == ["cc", "bb"]
    assert predictions[2].lang in ALPHABETS and 0 < predictions[2].score <= 1


def test_texts_without_letters_are_undetermined(spark, model):
    assert identify(spark, model, [None, "", "12 ... €🙂 ́"]) == [("und", 0.0, 0)] * 3
    assert identify(spark, model, []) == []


def test_ties_resolve_to_first_language(spark, model):
    tied_model = LanguageModel(model.trie, ["x", "y"], model.probabilities[[0, 0]])
    assert identify(spark, tied_model, ["one two"]) == [("x", 0.5, 2)]


def test_model_trained_on_empty_input_returns_undetermined(spark, ranks_path):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA), ranks_path)
    assert identify(spark, model, ["some words", None]) == [
        ("und", 0.0, 2),
        ("und", 0.0, 0),
    ]
