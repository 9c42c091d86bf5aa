"""Collocation extraction using the mean and variance of word pair distances (Smadja, 1993).

A pair's statistics are stored as *distance sums*: ``count``, ``total`` and ``squares`` of its
distances. Map-side partial aggregation means even a very common pair shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import date_sub, desc, expr, greatest, lag, least, when

from chatterlens.functions.columns import ColumnOrName, exprs
from chatterlens.functions.moments import (
    population_sd,
    variance_sort_key,
    variation_coefficient,
    has_variance,
)
from chatterlens.functions.text import phrase_key, phrase_words
from chatterlens.operators.ordering import RunningAggregate, running_overall, top_rows
from chatterlens.operators.posts import active_days, with_valid_day, without_reposts
from chatterlens.operators.rules import match_rules
from chatterlens.operators.tokens import (
    MAX_DISTANCE,
    pair_occurrences,
    sized_for_pairs,
    tokenize,
)
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

TOP_PHRASES = 25
SUM_COLUMNS = ("count", "total", "squares")
STATISTICS_COLUMNS = ("phrases", "count", "mean", "sd", "cov")

_WORD_COLUMNS = ("first_word", "second_word")
_DISTANCE_AGG_EXPRS = (
    "count(*) AS count",
    "sum(distance) AS total",
    "sum(distance * distance) AS squares",
)


def distance_sums(pairs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate pair occurrences into distance sums."""
    # A binary key bypasses Spark's fast hash map, which high-cardinality pairs nearly always miss.
    sums = pairs.groupBy(*per, expr("binary(phrases) AS phrases")).agg(
        *exprs(*_DISTANCE_AGG_EXPRS)
    )
    return sums.withColumn("phrases", expr("string(phrases)"))


def pair_sums(
    posts: DataFrame,
    stopwords: StopWords,
    per: Sequence[str] = (),
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Tokenize the posts and compute the distance sums of each word pair."""
    return distance_sums(
        pair_occurrences(tokenize(posts, stopwords), max_distance), per
    )


def signed_distance_sums(pairs: DataFrame) -> DataFrame:
    """Compute the distance sums of ``signed_occurrences`` from half as many rows.

    The two orders of a pair mirror each other, so only the alphabetical one is aggregated.
    """
    canonical_pairs = pairs.select(
        phrase_key(least(*_WORD_COLUMNS), greatest(*_WORD_COLUMNS)).alias("phrases"),
        expr("IF(first_word < second_word, distance, -distance) AS distance"),
    )
    first, second = phrase_words("phrases")
    both_orders = """inline(IF(
        phrases = mirrored,
        array(struct(phrases, 2 * count AS count, 0L AS total, 2 * squares AS squares)),
        array(
            struct(phrases, count, total, squares),
            struct(mirrored AS phrases, count, -total AS total, squares)
        )
    ))"""
    sums = distance_sums(canonical_pairs).withColumn(
        "mirrored", phrase_key(second, first)
    )
    return sums.selectExpr(both_orders)


def merge_sums(sums: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums for the same pair, such as those from different days."""
    sum_columns = [name for name in sums.columns if name not in (*per, "phrases")]
    return sums.groupBy(*per, "phrases").agg(
        *exprs(*(f"sum({c}) AS {c}" for c in sum_columns))
    )


def with_statistics(sums: DataFrame) -> DataFrame:
    """Add the ``mean`` distance, population standard deviation ``sd`` and ``cov = sd / mean``."""
    moments = sums.withColumns(
        {"mean": expr("total / count"), "sd": population_sd(*SUM_COLUMNS)}
    )
    return moments.withColumn("cov", variation_coefficient("sd", "mean"))


def drop_fixed_distance(sums: DataFrame) -> DataFrame:
    """Drop pairs whose distance never varies, which includes those seen only once."""
    return sums.filter(has_variance(*SUM_COLUMNS))


def variance_sort_order() -> list[ColumnOrName]:
    """Return the sort order for the output of ``prepare_for_ranking``."""
    return ["variance_key", desc("count"), "phrases"]


def prepare_for_ranking(sums: DataFrame) -> DataFrame:
    """Keep pairs with nonzero variance and add a ``variance_key`` that sorts them exactly."""
    return drop_fixed_distance(sums).withColumn(
        "variance_key", variance_sort_key(*SUM_COLUMNS)
    )


def lowest_variance_pairs(
    sums: DataFrame, k: int = TOP_PHRASES, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` pairs with the lowest nonzero variance, with their ``rank`` and statistics.

    Variances are compared exactly. Ties are broken by descending count, then by phrase.
    """
    top_pairs = top_rows(prepare_for_ranking(sums), variance_sort_order(), k, per)
    return with_statistics(top_pairs).select(*per, "rank", *STATISTICS_COLUMNS)


def rank_all_pairs(sums: DataFrame) -> DataFrame:
    """Return ``rank`` and ``phrases`` as ranked by ``lowest_variance_pairs``, without a limit."""
    ranked = running_overall(
        prepare_for_ranking(sums),
        variance_sort_order(),
        ahead=RunningAggregate("sum", "1"),
    )
    return ranked.selectExpr("ahead + 1 AS rank", "phrases")


def find_collocations(
    posts: DataFrame,
    stopwords: StopWords,
    k: int = TOP_PHRASES,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``lowest_variance_pairs`` of the posts' texts, using one scan and one shuffle."""
    return lowest_variance_pairs(
        pair_sums(posts, stopwords, max_distance=max_distance), k
    )


def original_collocations(
    posts: DataFrame, stopwords: StopWords, k: int = TOP_PHRASES
) -> DataFrame:
    """Find collocations after excluding reposts and deduplicating on post ID and text."""
    originals = (
        without_reposts(posts).filter("id_str IS NOT NULL").select("id_str", "text")
    )
    return find_collocations(originals.distinct(), stopwords, k)


def trailing_collocations(
    posts: DataFrame, stopwords: StopWords, days: int = 3, k: int = TOP_PHRASES
) -> DataFrame:
    """Find collocations over a trailing window of ``days`` ending on each day with posts.

    ``previous_rank`` is the pair's rank on the day before. Each post is tokenized once, and the
    daily sums are shuffled before they are exploded into the windows that contain them.
    """
    window_end_days = expr(
        f"explode(array({', '.join(f'day + {offset}' for offset in range(days))}))"
    )
    with sized_for_pairs(posts) as sized_posts:
        daily_sums = pair_sums(
            with_valid_day(sized_posts), stopwords, per=["day"]
        ).repartition("phrases")
        window_sums = daily_sums.withColumn("day", window_end_days).join(
            active_days(posts), "day", "left_semi"
        )
        top_pairs = materialize(
            lowest_variance_pairs(merge_sums(window_sums, per=["day"]), k, per=["day"])
        )
    phrase_window = Window.partitionBy("phrases").orderBy("day")
    ranked_previous_day = lag("day").over(phrase_window) == date_sub("day", 1)
    return top_pairs.withColumn(
        "previous_rank", when(ranked_previous_day, lag("rank").over(phrase_window))
    )


def rule_collocations(
    posts: DataFrame, stopwords: StopWords, rules: DataFrame, k: int = TOP_PHRASES
) -> DataFrame:
    """Find collocations in each rule's matching posts, treating its words as extra stop words."""
    tokenized = tokenize(
        match_rules(posts.select("text"), rules), stopwords, "rule_words"
    )
    return lowest_variance_pairs(
        distance_sums(pair_occurrences(tokenized), ["rule_id"]), k, ["rule_id"]
    )


def fixed_distance_pairs(
    posts: DataFrame, stopwords: StopWords, min_authors: int = 3
) -> DataFrame:
    """Find constant-distance pairs used by at least ``min_authors`` authors, excluding reposts."""
    texts = without_reposts(posts).selectExpr("user.id_str AS user_id", "text")
    author_aggs = exprs(
        "count(*) AS count", "min(distance) AS nearest", "max(distance) AS farthest"
    )
    pair_aggs = exprs(
        "min(nearest) AS distance",
        "max(farthest) AS farthest",
        "sum(count) AS count",
        "count(user_id) AS n_authors",
    )
    with sized_for_pairs(texts) as sized_texts:
        by_author = pair_occurrences(tokenize(sized_texts, stopwords)).groupBy(
            "phrases", "user_id"
        )
        pairs = by_author.agg(*author_aggs).groupBy("phrases").agg(*pair_aggs)
        fixed_pairs = pairs.filter(
            f"distance = farthest AND n_authors >= {min_authors}"
        )
        return materialize(fixed_pairs.drop("farthest"))
