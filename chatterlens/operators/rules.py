"""Keyword rules. In a track such as ``gift card,coupon`` commas mean OR and spaces mean AND.

Tracks and texts are normalized the same way and matched on whole words, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    exists,
    expr,
    forall,
    lit,
    size,
    split,
    transform,
    try_divide,
)

from chatterlens.functions.columns import ColumnOrName, exprs, is_one_of
from chatterlens.functions.text import clean_words
from chatterlens.operators.joins import even_lookup, lookup
from chatterlens.operators.posts import deduplicate_posts, with_computed
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import MAX_INLINE_WORDS, TRACKED_KEYWORD


def parse_track_alternatives(track: ColumnOrName) -> Column:
    """Parse a track into one word array per alternative. Empty alternatives keep their index."""
    return transform(split(track, ","), clean_words)


def filter_by_track(posts: DataFrame, track: str = TRACKED_KEYWORD) -> DataFrame:
    """Return the posts whose text matches ``track``. Supports batch and streaming input."""

    def matches_track(words: Column) -> Column:
        any_match = lit(False)
        for alternative in track.split(","):
            terms = clean_words(lit(alternative))
            has_all_terms = forall(terms, lambda term: array_contains(words, term))
            any_match |= (size(terms) > 0) & has_all_terms
        return any_match

    # The one-element array binds the words to a lambda variable, so each text is split only once.
    return posts.filter(exists(array(clean_words("text")), matches_track))


def _index_alternatives_by_rarest_word(rules: DataFrame) -> DataFrame:
    """Index each alternative by its rarest word: the one used by the fewest alternatives."""
    parsed = rules.select(
        "rule_id", parse_track_alternatives("track").alias("alternatives")
    )
    alternatives = parsed.selectExpr(
        "*", "posexplode_outer(alternatives) AS (place, terms)"
    )
    words = alternatives.selectExpr("*", "explode(array_distinct(terms)) AS word")
    word_counts = words.groupBy("word").agg(expr("count(*) AS shared_by"))
    rank_sql = "row_number() OVER (PARTITION BY rule_id, place ORDER BY shared_by, word) AS choice"
    return (
        words.join(word_counts, "word")
        .selectExpr("*", rank_sql)
        .filter("choice = 1")
        .selectExpr(
            "word",
            "rule_id",
            "place + 1 AS alternative",
            "array_remove(terms, word) AS other_terms",
            "filter(slice(alternatives, 1, place), terms -> size(terms) > 0) AS earlier",
            "array_distinct(flatten(alternatives)) AS rule_words",
        )
    )


def _filter_to_rule_words(alternatives: DataFrame) -> Column:
    """Filter ``words`` to those used by a rule, unless there are too many to inline."""
    terms = alternatives.selectExpr("explode(array_append(other_terms, word))")
    term_rows = terms.take(MAX_INLINE_WORDS + 1)
    if len(term_rows) > MAX_INLINE_WORDS:
        return col("words")
    return expr(
        f"filter(words, word -> {is_one_of('word', {row[0] for row in term_rows})})"
    )


def match_rules(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per post and matching rule. Supports batch and streaming posts.

    Adds ``rule_id``, ``alternative`` (the 1-based index of the first match) and ``rule_words``.
    A post is joined only to the alternatives indexed by one of its words, so the cost does not
    grow with the number of rules. An alternative is skipped if an earlier one in the same rule
    matches, which avoids a shuffle to deduplicate the result.
    """
    alternatives = materialize(_index_alternatives_by_rarest_word(rules))
    tokenized = posts.withColumn("words", clean_words("text"))
    post_words = tokenized.withColumn(
        "words", array_distinct(_filter_to_rule_words(alternatives))
    ).selectExpr("*", "explode_outer(words) AS word")
    has_all_terms = "forall({}, term -> array_contains(words, term))"
    is_first_match = expr(
        f"{has_all_terms.format('other_terms')} "
        f"AND NOT exists(earlier, terms -> {has_all_terms.format('terms')})"
    )
    candidates = with_computed(
        lookup(post_words, alternatives, "word"), "matches", is_first_match
    )
    matches = candidates.filter("matches")
    return matches.select(*posts.columns, "rule_id", "alternative", "rule_words")


def rule_accuracy(posts: DataFrame, labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's ``precision`` and ``recall`` on posts labelled for relevance.

    Posts are deduplicated by id, keeping the minimum text. A metric is null if its denominator
    is 0.
    """
    valid_labels = labels.select("id_str", "relevant").dropna()
    labelled = materialize(
        even_lookup(deduplicate_posts(posts, "text"), valid_labels, "id_str")
    )
    # Add one unlabelled row per rule so that rules with no matches still appear in the output.
    matches = match_rules(labelled, rules).unionByName(rules, allowMissingColumns=True)
    counts = matches.groupBy("rule_id").agg(
        *exprs("count(relevant) AS n_labelled", "count_if(relevant) AS n_relevant")
    )
    total_relevant = labelled.selectExpr("count_if(relevant)").scalar()
    return counts.select(
        "*",
        try_divide("n_relevant", "n_labelled").alias("precision"),
        try_divide("n_relevant", total_relevant).alias("recall"),
    )
