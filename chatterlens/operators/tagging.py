"""Tag posts with the top phrases, and build highlights and reports from the tags.

``ranked_df`` is a top-k list of ``rank`` and ``phrases``, as returned by ``lowest_variance_pairs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    call_function,
    desc,
    expr,
    get,
    inline,
    sha2,
)

from chatterlens.functions.clock import HOUR_MS, period_start
from chatterlens.functions.columns import constant, exprs, is_one_of, sql_string
from chatterlens.functions.text import contains_in_order, fold_text, phrase_search_terms
from chatterlens.operators.collocations import distance_sums, rank_all_pairs
from chatterlens.operators.joins import MAX_HOT_KEYS, lookup, shuffle_join
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.posts import (
    USER_ID,
    drop_null_text,
    deduplicate_posts,
    with_valid_millis,
    with_computed,
)
from chatterlens.operators.tokens import (
    MAX_DISTANCE,
    pair_occurrences,
    sized_for_pairs,
    tokenize,
)
from chatterlens.schemas import struct_type
from chatterlens.sources.scratch import materialize, materialize_with_row_id
from chatterlens.sources.stopwords import StopWords

# Lists up to this size compile to one CASE branch per phrase. Longer lists use an array filter.
MAX_UNROLLED_PHRASES = 200
SHOWN_HIGHLIGHTS = 10

_ENTRY_FIELDS = {
    "rank": "int",
    "phrases": "string",
    "count": "bigint",
    "first": "string",
    "second": "string",
}


class PhraseList:
    """A top-k list of phrases, collected once so that queries can embed it as a literal.

    Matching against a literal needs no join or shuffle, and works on streaming DataFrames.
    """

    def __init__(self, ranked_df: DataFrame) -> None:
        first, second = phrase_search_terms("phrases")
        entries_df = ranked_df.withColumns({"first": first, "second": second}).select(
            *_ENTRY_FIELDS
        )
        self._rows: list[Row] = sorted(entries_df.collect())

    def entries(self) -> Column:
        """Return the list as an array of structs, best rank first."""
        entries = [row.asDict() for row in self._rows]
        return constant(entries, f"array<{struct_type(_ENTRY_FIELDS)}>")

    def matching(self, folded_text_col: str) -> Column:
        """Return the ``entries`` that match the normalized text column."""
        predicate = contains_in_order(folded_text_col, "entry.first", "entry.second")
        return call_function("filter", self.entries(), expr(f"entry -> {predicate}"))

    def best_match(self, folded_text_col: str) -> Column:
        """Return the best-ranked entry that matches the normalized text column, or null."""
        if not 0 < len(self._rows) <= MAX_UNROLLED_PHRASES:
            return get(self.matching(folded_text_col), 0)
        terms = ((sql_string(row.first), sql_string(row.second)) for row in self._rows)
        predicates = (
            contains_in_order(folded_text_col, first, second) for first, second in terms
        )
        branches = " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        return get(self.entries(), expr(f"CASE {branches} END"))

    def holds(self, phrases: str) -> str:
        """Return a SQL predicate for whether an expression is one of the phrases."""
        return is_one_of(phrases, {row.phrases for row in self._rows})

    def starts_with(self, token: str) -> str:
        """Return a SQL predicate for whether an expression is the first token of any phrase."""
        return is_one_of(token, {row.phrases.partition(" ")[0] for row in self._rows})


def with_best_phrase(posts: DataFrame, phrases: PhraseList) -> DataFrame:
    """Normalize ``text`` and add ``rank``, ``phrases`` and ``count`` of its best match, or nulls.

    Matching is by substring, without word boundaries or a distance limit: ``gift card`` matches
    ``regift discard pile``, but not a text that ends with ``card``.
    """
    normalized = posts.withColumn("text", fold_text("text"))
    tagged = with_computed(normalized, "best", phrases.best_match("text"))
    return tagged.select(*posts.columns, "best.rank", "best.phrases", "best.count")


def tag_with_phrases(posts: DataFrame, phrases: PhraseList) -> DataFrame:
    """Apply ``with_best_phrase`` to batch or streaming posts and drop unmatched rows."""
    return with_best_phrase(drop_null_text(posts), phrases).filter("rank IS NOT NULL")


def summarise_tags(tagged: DataFrame, *keys: str) -> DataFrame:
    """Count the tagged posts per phrase, keeping the lexicographically first text as an example."""
    return tagged.groupBy(*keys).agg(*exprs("count(*) AS n_posts", "min(text) AS text"))


def top_highlights(highlights: DataFrame, n: int = SHOWN_HIGHLIGHTS) -> DataFrame:
    """Return the top ``n`` highlights by rank, each with its ``position`` and JSON ``payload``."""
    top_n = top_rows(highlights, ["rank"], n, rank="position")
    return top_n.withColumn("payload", expr("to_json(struct(phrases, count, text))"))


def top_texts_by_reach(posts: DataFrame, phrases: PhraseList, n: int = 3) -> DataFrame:
    """Return the top ``n`` texts per phrase by the total followers of their distinct authors."""
    tagged = tag_with_phrases(
        posts.selectExpr("text", USER_ID, "user.followers_count"), phrases
    )
    authors = tagged.groupBy("phrases", "text", "user_id").agg(
        expr("max(followers_count) FILTER (WHERE user_id IS NOT NULL) AS followers")
    )
    texts = authors.groupBy("phrases", "text").agg(
        *exprs("count(user_id) AS n_authors", "nvl(sum(followers), 0) AS reach")
    )
    top_texts = top_rows(
        texts, [desc("reach"), "text"], n, per=["phrases"], rank="position"
    )
    return top_texts.select("phrases", "position", "text", "n_authors", "reach")


def sample_by_phrase(posts: DataFrame, phrases: PhraseList, n: int = 20) -> DataFrame:
    """Sample up to ``n`` posts per phrase, ordering by a hash of the id for deterministic results.

    ``weight`` is the sampling weight: how many of the phrase's posts each sampled post represents.
    """
    tagged = tag_with_phrases(
        posts.filter("id_str IS NOT NULL").select("id_str", "text"), phrases
    )
    population = materialize(
        tagged.groupBy("phrases", "id_str").agg(expr("min(text) AS text"))
    )
    weights = population.groupBy("phrases").agg(
        expr(f"greatest(count(*) / {n}, 1) AS weight")
    )
    sample = top_rows(
        population, [sha2("id_str", 256)], n, per=["phrases"], rank="position"
    )
    return sample.join(weights, "phrases").select(
        "phrases", "position", "id_str", "text", "weight"
    )


def hourly_phrase_volume(posts: DataFrame, phrases: PhraseList) -> DataFrame:
    """Compute each phrase's hourly post count, share of all posts that hour, and running total."""
    posts_with_hour = with_valid_millis(posts).select(
        period_start("millis", HOUR_MS).alias("hour_start"), "text"
    )
    by_phrase_hour = with_best_phrase(posts_with_hour, phrases).groupBy(
        "phrases", "hour_start"
    )
    return (
        by_phrase_hour.agg(expr("count(*) AS n_posts"))
        .selectExpr(
            "*", "n_posts / sum(n_posts) OVER (PARTITION BY hour_start) AS share"
        )
        .filter("phrases IS NOT NULL")
        .selectExpr(
            "*",
            "sum(n_posts) OVER (PARTITION BY phrases ORDER BY hour_start) AS running_posts",
        )
    )


def audit_tags(
    posts: DataFrame, stopwords: StopWords, phrases: PhraseList
) -> DataFrame:
    """For each phrase, count the posts that contain the word pair, match it by substring, or both.

    ``n_tagged`` counts the posts for which the phrase is the best match.
    """
    pairs_sql = (
        f"transform(slice(tokens, i + 2, {MAX_DISTANCE}), next -> token || ' ' || next)"
    )
    pairs_lambda = (
        f"(token, i) -> IF({phrases.starts_with('token')}, {pairs_sql}, array())"
    )
    pair_matches_sql = f"filter(flatten(transform(tokens, {pairs_lambda})), pair -> {phrases.holds('pair')})"
    matches = (
        tokenize(posts.select("text"), stopwords)
        .withColumn("text", fold_text("text"))
        .select(
            expr(f"{pair_matches_sql} AS held"),
            phrases.matching("text").phrases.alias("matched"),
        )
    )
    exploded = matches.selectExpr(
        "*", "explode_outer(array_union(held, matched)) AS phrases"
    )
    # Add a placeholder row per phrase to supply its rank and retain phrases with no matches.
    one_row = posts.sparkSession.range(1, numPartitions=1)
    ranks = one_row.select(inline(phrases.entries())).select("rank", "phrases")
    combined = exploded.filter("phrases IS NOT NULL").unionByName(
        ranks, allowMissingColumns=True
    )
    has_pair = "array_contains(held, phrases)"
    has_substring = "array_contains(matched, phrases)"
    counts = combined.groupBy("phrases").agg(
        *exprs(
            "max(rank) AS rank",
            f"count_if({has_pair}) AS n_with_pair",
            f"count_if({has_substring}) AS n_matched",
            f"count_if({has_pair} AND {has_substring}) AS n_both",
            "count_if(get(matched, 0) = phrases) AS n_tagged",
        )
    )
    return counts.select("rank", "phrases", *counts.columns[2:])


def concordance(
    posts: DataFrame, stopwords: StopWords, phrases: PhraseList, context: int = 3
) -> DataFrame:
    """Return the token span of each phrase occurrence, with ``context`` tokens on either side."""
    pairs = pair_occurrences(tokenize(posts.select("id_str", "text"), stopwords))
    left_sql = f"slice(tokens, greatest(position - {context}, 1), least(position - 1, {context}))"
    matched_pairs = pairs.filter(phrases.starts_with("first_word")).filter(
        phrases.holds("phrases")
    )
    return matched_pairs.selectExpr(
        "id_str",
        "phrases",
        "position",
        f"array_join({left_sql}, ' ') AS left_context",
        "array_join(slice(tokens, position, distance + 1), ' ') AS span",
        f"array_join(slice(tokens, position + distance + 1, {context}), ' ') AS right_context",
    )


def _lookup_phrase_ranks(
    pairs: DataFrame, sums: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the ``row_id`` and ``rank`` of each occurrence of a dictionary phrase.

    To avoid skew, the most frequent pairs are broadcast joined, leaving no hot keys to count or
    shuffle.
    """
    top_pairs = (
        sums.orderBy(desc("count"), "phrases").limit(MAX_HOT_KEYS).select("phrases")
    )
    hot_keys = broadcast(materialize(top_pairs))
    occurrences = pairs.select("row_id", "phrases")
    hot_matches = occurrences.join(
        broadcast(dictionary.join(hot_keys, "phrases", "semi")), "phrases"
    )
    cold_matches = shuffle_join(
        occurrences.join(hot_keys, "phrases", "anti"), dictionary, "phrases"
    )
    return hot_matches.unionByName(cold_matches).drop("phrases")


def tag_with_dictionary(
    posts: DataFrame, stopwords: StopWords, min_count: int = 5
) -> DataFrame:
    """Tag each post with its best-ranked phrase from a dictionary of frequent word pairs.

    The dictionary contains all pairs that vary in distance and occur at least ``min_count`` times.
    It grows with the input, so it is joined to the posts' word pairs instead of being matched by
    substring. ``n_phrases`` is the number of distinct dictionary phrases in a post.
    """
    with sized_for_pairs(posts.select("id_str", "text")) as texts:
        tokenized = materialize_with_row_id(tokenize(texts, stopwords).drop("text"))
        pairs = pair_occurrences(tokenized)
        frequent_pairs = materialize(
            distance_sums(pairs).filter(f"count >= {min_count}")
        )
        dictionary = materialize(rank_all_pairs(frequent_pairs))
        by_post = (
            _lookup_phrase_ranks(pairs, frequent_pairs, dictionary)
            .repartition("row_id")
            .groupBy("row_id")
        )
        best_ranks = by_post.agg(
            *exprs("min(rank) AS rank", "int(count(DISTINCT rank)) AS n_phrases")
        )
        ranks_with_ids = shuffle_join(
            best_ranks, tokenized.select("row_id", "id_str"), "row_id"
        )
        tagged = materialize(ranks_with_ids.drop("row_id"))
    return lookup(tagged, dictionary, "rank").select(
        "id_str", "rank", "phrases", "n_phrases"
    )


def summarise_phrase_sentiment(
    posts: DataFrame, phrases: PhraseList, predictions: DataFrame
) -> DataFrame:
    """Count each phrase's tagged posts by sentiment.

    ``predictions`` has one row per post: ``id_str``, ``predicted`` and ``confidence``. ``praise``
    and ``complaint`` are the highest-confidence positive and negative texts. ``balance`` ranges
    from -1 if all posts are negative to 1 if all are positive.
    """
    tagged = tag_with_phrases(deduplicate_posts(posts, "text"), phrases)
    top_text_template = (
        "max(struct(confidence, text)) FILTER (WHERE predicted = '{}').text"
    )
    summary = (
        shuffle_join(tagged, predictions, "id_str")
        .groupBy("rank", "phrases")
        .agg(
            *exprs(
                "count(*) AS n_posts",
                "count_if(predicted = 'positive') AS n_positive",
                "count_if(predicted = 'negative') AS n_negative",
                f"{top_text_template.format('positive')} AS praise",
                f"{top_text_template.format('negative')} AS complaint",
            )
        )
    )
    return summary.selectExpr("*", "(n_positive - n_negative) / n_posts AS balance")
