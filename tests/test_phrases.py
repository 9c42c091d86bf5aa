"""Test collocations, tagging and multiword phrases on small synthetic corpora."""

from __future__ import annotations

from collections import Counter

import pytest

from chatterlens.operators import tagging
from chatterlens.operators.collocations import (
    distance_sums,
    find_collocations,
    pair_sums,
    signed_distance_sums,
)
from chatterlens.operators.rules import match_rules, filter_by_track
from chatterlens.operators.tagging import PhraseList, summarise_tags, tag_with_phrases
from chatterlens.operators.tokens import pair_occurrences, signed_occurrences, tokenize
from chatterlens.plans.common_sql import POSTS, tokenized
from chatterlens.plans.phrases import multiword_phrase_growth
from chatterlens.sources.tables import read_corpus, read_table
from tests.odd_tables import TRACKS
from tests.support import run_sql, collect_sorted, stopwords, table, texts

CORPUS = (
    "Gift card deal today",
    "gift card sale",
    "RT @Bob: gift card deal",
    "gift red card now",
    "black friday deal",
    "Black big Friday deal",
    None,
    "card holders love gift card perks",
    "regift discard pile",
    "gift card",
    "black friday gift card haul",
)


def test_collocations_of_a_small_corpus(spark):
    posts = texts(spark, *CORPUS)
    sums = pair_sums(posts, stopwords(spark))
    assert tuple(sums.selectExpr("count(*)", "sum(count)").first()) == (46, 58)
    assert collect_sorted(find_collocations(posts, stopwords(spark))) == [
        pytest.approx((1, "gift card", 7, 1.142857, 0.349927, 0.306186), abs=1e-6),
        pytest.approx((2, "black friday", 3, 1.333333, 0.471405, 0.353553), abs=1e-6),
        (3, "black deal", 2, 2.5, 0.5, 0.2),
    ]


def test_tags_and_highlights_of_a_small_corpus(spark):
    posts = texts(spark, *CORPUS)
    tagged = tag_with_phrases(
        posts, PhraseList(find_collocations(posts, stopwords(spark)))
    )
    assert {int(row.id_str): row.phrases for row in tagged.collect()} == {
        **dict.fromkeys([1, 2, 3, 4, 9, 11], "gift card"),
        **dict.fromkeys([5, 6], "black friday"),
    }
    assert collect_sorted(summarise_tags(tagged, "rank", "phrases", "count")) == [
        (1, "gift card", 7, 6, "black friday gift card haul"),
        (2, "black friday", 3, 2, "black big friday deal"),
    ]


def test_repeated_word_pair_tags_no_posts(spark):
    posts = texts(spark, "ha ha ha ha ")
    collocations = find_collocations(posts, stopwords(spark))
    assert [row.phrases for row in collocations.collect()] == ["ha ha"]
    assert tag_with_phrases(posts, PhraseList(collocations)).isEmpty()


def test_tags_are_unchanged_when_phrase_list_exceeds_unroll_limit(spark, monkeypatch):
    posts = texts(spark, *CORPUS)
    phrase_list = PhraseList(find_collocations(posts, stopwords(spark)))
    unrolled = collect_sorted(tag_with_phrases(posts.select("text"), phrase_list))
    monkeypatch.setattr(tagging, "MAX_UNROLLED_PHRASES", 1)
    assert (
        collect_sorted(tag_with_phrases(posts.select("text"), phrase_list))
        == unrolled
        != []
    )


def test_pair_count_is_linear_in_text_length(spark):
    posts = texts(spark, *("w " * length for length in (0, 1, 2, 3, 4, 5, 100_000)))
    pair_counts = (
        pair_occurrences(tokenize(posts, stopwords(spark))).groupBy("id_str").count()
    )
    assert dict(pair_counts.collect()) == {
        "3": 1,
        "4": 3,
        "5": 6,
        "6": 10,
        "7": 399_990,
    }


def test_signed_distance_sums_match_sums_of_signed_occurrences(spark):
    pairs = pair_occurrences(
        tokenize(texts(spark, *CORPUS, "ha ha ha"), stopwords(spark))
    )
    assert collect_sorted(signed_distance_sums(pairs)) == collect_sorted(
        distance_sums(signed_occurrences(pairs))
    )


def test_duplicating_and_repartitioning_posts_only_doubles_counts(spark, odd_dir):
    posts, stop_words = read_corpus(spark, odd_dir)
    baseline = find_collocations(posts, stop_words)
    doubled = find_collocations(posts.union(posts).repartition(5), stop_words)
    assert collect_sorted(doubled) == collect_sorted(
        baseline.withColumn("count", 2 * baseline["count"])
    )


@pytest.mark.parametrize("track", [track for track in TRACKS if track is not None])
def test_filter_by_track_agrees_with_match_rules(spark, odd_dir, track):
    posts = read_table(spark, odd_dir, "posts").select("id_str", "text")
    matched = match_rules(
        posts, table(spark, "track_rules", [{"rule_id": 1, "track": track}])
    )
    assert collect_sorted(filter_by_track(posts, track)) == collect_sorted(
        matched.select(posts.columns)
    )


def brute_force_phrases(data_dir):
    originals_sql = f"SELECT DISTINCT text FROM ({POSTS}) WHERE reposted_id IS NULL"
    documents = run_sql(tokenized(originals_sql), data_dir)["tokens"].to_pylist()
    for _ in range(3):
        token_counts = Counter(token for tokens in documents for token in tokens)
        pair_counts = Counter(
            pair for tokens in documents for pair in zip(tokens, tokens[1:])
        )
        for tokens in documents:
            i = 0
            while i + 1 < len(tokens):
                left, right = tokens[i : i + 2]
                if pair_counts[left, right] >= max(
                    5, (token_counts[left] + token_counts[right]) / 4
                ):
                    tokens[i : i + 2] = [f"{left} {right}"]
                i += 1
    phrases = Counter(token for tokens in documents for token in tokens if " " in token)
    return sorted(
        (phrase, phrase.count(" ") + 1, count) for phrase, count in phrases.items()
    )


def test_phrase_growth_matches_brute_force(spark, data_dir):
    expected = brute_force_phrases(data_dir)
    assert max(length for _, length, _ in expected) > 2
    assert collect_sorted(multiword_phrase_growth(spark, data_dir)) == expected


def test_phrase_growth_with_salted_joins(spark, odd_dir, large_table_joins):
    assert collect_sorted(
        multiword_phrase_growth(spark, odd_dir)
    ) == brute_force_phrases(odd_dir)
