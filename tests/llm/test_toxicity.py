"""Tests for the label model and the toxicity classifier, using synthetic votes and text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chatterlens.llm.label_model import fit_label_model
from chatterlens.llm.toxic_voters import VoterEnsemble
from chatterlens.llm.toxicity import train_toxicity_model
from tests.llm.samples import documents, make_df, random_words, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_words(random.Random(21), 300)


def random_non_toxic_text(rng, num_words=25):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def score_texts(spark, model, texts):
    return [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(22)
    y_true = rng.random(60_000) < 0.3
    vote_probs = np.array(
        [[0.05, 0.1, 0.02, 0.2, 0.05, 0.5], [0.7, 0.6, 0.4, 0.5, 0.8, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < vote_probs[y_true.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(int)
    voter_labels = np.array([1, 1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), voter_labels
    )

    true_accuracies = [
        (y_true[votes[:, voter] == 1] == label).mean()
        for voter, label in enumerate(voter_labels)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.parents.tolist() == [-1] * 6 + [3]
    assert model.correlations[3, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    p_single, p_correlated = model.posterior(
        np.array([[0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 1, 0, 0, 1]])
    )
    assert p_correlated == pytest.approx(p_single, abs=0.02)


def test_each_voter_type_fires_on_matching_text():
    ensemble = VoterEnsemble()
    texts = [
        "You are an IDIOT",
        "shut up, f**k!!!",
        "THIS WAS BAD! thanks",
        "a clownfish",
        None,
    ]
    votes = ensemble.votes(ensemble.ballots(pa.array(texts)).to_numpy())
    assert [
        [ensemble.names[voter] for voter in np.flatnonzero(row)] for row in votes
    ] == [
        ["insults", "personal attack"],
        ["dismissal", "masked profanity", "angry punctuation"],
        ["courtesy", "shouting"],
        [],
        [],
    ]


def test_labeled_training_generalizes_to_unseen_variants_of_new_toxic_words(spark):
    rng = random.Random(23)
    toxic_flags = [n % 6 == 0 for n in range(900)]
    texts = [
        random_non_toxic_text(rng) + f" zorbl{random_words(rng, 1)[0]}" * is_toxic
        for is_toxic in toxic_flags
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (900, None)]
    labels = [
        *enumerate(map(int, toxic_flags[:300])),
        (0, 0),
        (None, 1),
        (900, None),
        (999, 1),
    ]
    corpus = with_conflicting_columns(
        make_df(spark, rows, "doc_id int, text string"), "known", "toxic"
    )
    model = train_toxicity_model(
        corpus, make_df(spark, labels, LABEL_SCHEMA), max_examples=600
    )

    long_text = random_non_toxic_text(rng, 100_000)
    scores = score_texts(
        spark,
        model,
        [
            f"{long_text} Zorblest",
            "zorblings",
            long_text,
            random_non_toxic_text(rng),
            "",
            None,
        ],
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert 0 < scores[-1] == scores[-2] < 0.1


def test_weak_supervision_learns_words_outside_voter_lexicons(spark):
    rng = random.Random(24)
    toxic_terms = ["idiot", "stupid", "scum", "shut up", "bastard", "grobnik"]
    texts = [
        " ".join(
            [random_non_toxic_text(rng), *rng.sample(toxic_terms, 3 * (n % 5 == 0))]
        )
        for n in range(1_000)
    ]
    model = train_toxicity_model(
        documents(spark, texts), make_df(spark, [], LABEL_SCHEMA)
    )
    known_score, unknown_score, clean_score = score_texts(
        spark, model, ["stupid idiot scum", "grobnik", random_non_toxic_text(rng)]
    )
    assert known_score > 0.9 and clean_score < 0.05 and unknown_score > 5 * clean_score


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert all(0 < score < 0.5 for score in score_texts(spark, model, ["idiot", None]))
    assert score_texts(spark, model, []) == []
