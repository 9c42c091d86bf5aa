"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.edit_distance import edit_distance, within_distance
from chatterlens.llm.lines import (
    _edit_distance_lower_bound,
    _normalised_lengths,
    _normalise_all,
    _packed_character_counts,
    deduplicate_lines,
    normalise,
    simhash,
)
from chatterlens.llm.words import NON_ALPHANUMERIC, find_words
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_df,
    random_text,
    random_words,
    with_conflicting_columns,
)


def compute_simhash_bits(lines):
    words = find_words(pa.array(lines), NON_ALPHANUMERIC)
    return np.unpackbits(simhash(words, words.hashes(), blocks=6), axis=1)


def are_candidates(left_bits, right_bits):
    diff_mask = left_bits != right_bits
    return diff_mask.sum() <= 48 and not all(map(any, np.split(diff_mask, 6)))


def alike(left, right):
    max_distance = 15 * max(len(left), len(right)) // 100
    return (
        abs(len(left) - len(right)) <= max_distance
        and edit_distance(left, right) <= max_distance
    )


def expected_texts(texts):
    doc_lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    normalised = [normalise(line.encode()) for _, line in doc_lines]
    component_ids = brute_force.connected_components(normalised, alike)
    retained = [
        doc_line
        for i, doc_line in enumerate(doc_lines)
        if component_ids[i] == i or not normalised[i]
    ]
    return [
        "\n".join(line for doc_id, line in retained if doc_id == i)
        for i in range(len(texts))
    ]


@settings(max_examples=300, deadline=None)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_matches_brute_force(left, right):
    assert edit_distance(left, right) == brute_force.levenshtein(left, right)


@settings(max_examples=500, deadline=None)
@given(st.text("ab ", max_size=14), st.text("ab ", max_size=14))
def test_within_distance_is_exact_for_multiword_strings(left, right):
    distance = brute_force.levenshtein(left, right)
    assert within_distance(left, right, distance)
    assert not within_distance(left, right, distance - 1)


# Synthetic line fragments, including deliberately invalid UTF-8 sequences.
LINE_PIECES = [
    b"a",
    b"Z",
    b" ",
    b", ",
    b"\r",
    b"\0",
    "é漢".encode(),
    b"\xe6\xbc",
    b"\x80",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(LINE_PIECES)).map(b"".join)))
def test_vectorised_normalisation_and_lengths_match_per_line_results(lines):
    column = pa.array(lines, pa.binary())
    expected = list(map(normalise, lines))
    assert _normalise_all(column) == expected
    words = find_words(column, NON_ALPHANUMERIC).without_empty_texts()
    assert _normalised_lengths(words).tolist() == [
        len(line) for line in expected if line
    ]


@settings(max_examples=300, deadline=None)
@given(
    *[st.lists(st.sampled_from([*LINE_PIECES, b"a" * 15, b"\xff"])).map(b"".join)] * 2
)
def test_character_count_bound_never_exceeds_edit_distance(left, right):
    pair = [b"x" + left, right + b"y"]
    words = find_words(pa.array([b"--", *pair]), NON_ALPHANUMERIC).without_empty_texts()
    bound = _edit_distance_lower_bound(
        _normalised_lengths(words)[:, None], _packed_character_counts(words)[:, None]
    )
    assert bound.item() <= brute_force.levenshtein(*map(normalise, pair))


def test_banded_edit_distance_matches_brute_force():
    rng = random.Random(22)
    # Generate synthetic strings and randomly edited copies.
    for _ in range(30):
        left = right = "".join(rng.choices("abc", k=220))
        for _ in range(rng.choice([2, 8, 30])):
            pos = rng.randint(0, len(right))
            num_deleted = rng.choice([0, 1, 9])
            right = (
                right[:pos]
                + rng.choice(["", "a", "cb" * 5])
                + right[pos + num_deleted :]
            )
        distance = brute_force.levenshtein(left, right)
        assert edit_distance(left, right) == distance and within_distance(
            left, right, distance
        )
        assert not within_distance(left, right, distance - 1)


def test_within_distance_is_exact_for_long_strings():
    rng = random.Random(13)
    for num_edits in (1, 10, 200):
        left = right = random_text(rng, 400)
        for pos in rng.sample(range(len(left) - 200), num_edits):
            right = right[:pos] + rng.choice(["", "#", "##"]) + right[pos + 1 :]
        distance = edit_distance(left, right)
        assert within_distance(left, right, distance)
        assert not within_distance(left, right, distance - 1)
    assert not within_distance(
        random_text(rng, 30_000), random_text(rng, 30_000), 30_000
    )


@pytest.mark.parametrize("length", [40, 30_000])
def test_hamming_distance_is_small_only_for_similar_lines(length):
    rng = random.Random(14)
    line = random_text(rng, length)
    original, edited, unrelated = compute_simhash_bits(
        [line, line + " extra", random_text(rng, length)]
    )
    assert (original != edited).sum() < 16 and (original != unrelated).sum() > 60


@pytest.mark.parametrize(
    ("length", "least_found"), [(12, 0.85), (20, 0.98), (45, 1), (300, 1)]
)
def test_candidate_recall_with_one_word_replaced(length, least_found):
    rng = random.Random(length)
    lines = [random_words(rng, length + 1) for _ in range(500)]
    original_bits = compute_simhash_bits([" ".join(words[1:]) for words in lines])
    edited_bits = compute_simhash_bits(
        [" ".join([words[0], *words[2:]]) for words in lines]
    )
    assert np.mean(list(map(are_candidates, original_bits, edited_bits))) >= least_found


def test_fingerprint_is_independent_of_other_lines_in_batch():
    rng = random.Random(23)
    lines = [
        "a",
        " ".join("abcdefghijklmnopqrst"),
        *(random_text(rng, n) for n in range(1, 200, 3)),
    ]
    assert compute_simhash_bits(lines).tolist() == [
        compute_simhash_bits([line])[0].tolist() for line in lines
    ]


def test_common_word_in_short_lines_does_not_skew_buckets():
    rng = random.Random(17)
    bits = compute_simhash_bits(
        [f"internationalisation {random_text(rng, 7)}" for _ in range(5_000)]
    )
    for block in np.split(bits, 6, axis=1):
        assert np.unique(block, axis=0, return_counts=True)[1].max() <= 10


@pytest.mark.parametrize("huge", [False, True])
def test_keeps_first_line_of_each_connected_component(spark, request, huge):
    if huge:
        request.getfixturevalue("tiny_tiles")
        request.getfixturevalue("large_table_joins")
    rng = random.Random(15)
    templates = [random_words(rng, count) for count in (8, 20, 40, 40, 80)]

    def make_variant():
        words = list(rng.choice(templates))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        if rng.random() < 0.15:
            # A shuffled line has the same fingerprint but is not a near-duplicate.
            rng.shuffle(words)
        return rng.choice(
            [" ".join(words), ", ".join(words).upper(), "", "--", random_text(rng, 9)]
        )

    texts = ["\n".join(make_variant() for _ in range(8)) for _ in range(50)]
    result = sorted(deduplicate_lines(documents(spark, texts)).collect())
    assert [row.text for row in result] == expected_texts(texts)
    distinct_lines = {
        normalise(line.encode()) for text in texts for line in text.split("\n")
    }
    assert (
        sum(row.lines.n_lines - row.lines.n_removed for row in result)
        < len(distinct_lines) - 20
    )


def test_deduplication_near_threshold_matches_exact_edit_similarity(spark):
    rng = random.Random(18)
    han_chars = "".join(map(chr, range(0x4E00, 0x5000)))

    # Each document is a synthetic line followed by an edited copy.
    def make_line_pair(parts, replacements, separator):
        edited = list(parts)
        for pos, replacement in zip(
            rng.sample(range(len(parts)), len(replacements)), replacements
        ):
            edited[pos] = replacement
        return f"{separator.join(parts)}\n{separator.join(edited)}"

    texts = []
    for _ in range(20):
        for length, num_edits in [(8, 1), (20, 3), (45, 5), (100, 10), (300, 40)]:
            texts.append(
                make_line_pair(
                    random_words(rng, length), random_words(rng, num_edits), " "
                )
            )
        for length, num_edits in [(7, 1), (13, 1), (14, 2), (17, 2), (60, 3)]:
            typos = rng.choices(["", "é", "éx"], k=num_edits)
            for letters in ("abcdefghijklmnop", han_chars):
                texts.append(make_line_pair(rng.choices(letters, k=length), typos, ""))
    expected = [expected_texts([text])[0] for text in texts]
    result = sorted(deduplicate_lines(documents(spark, texts)).collect())
    assert [row.text for row in result] == expected
    assert 200 < sum("\n" not in text for text in expected) < len(texts)


def test_handles_edge_case_rows_long_lines_and_extra_columns(spark):
    rng = random.Random(16)
    long_line = random_text(rng, 50_000)
    short_lines = "\n".join(f"line {n}" for n in range(3))
    rows = [
        (1, f"Hello, World!\n\n{long_line}\nhello world"),
        (2, f"x {long_line} y\n{short_lines}\n"),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, "HELLO WORLD\n" * 20_000),
        (6, "b"),
        (6, "a"),
        (6, "b"),
        (None, "no id"),
    ]
    extra_columns = ("node", "line", "lines_kept", "row")
    corpus_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), *extra_columns
    )
    result = sorted(deduplicate_lines(corpus_df).collect())
    assert [(row.doc_id, row.text, *row.lines) for row in result] == [
        (1, f"Hello, World!\n\n{long_line}", 3, 1),
        (2, f"{short_lines}\n", 4, 1),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, "", 20_000, 20_000),
        (6, "b", 1, 0),
    ]
    assert {row[name] for row in result for name in extra_columns} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
