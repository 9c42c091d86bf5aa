"""Descriptive statistics of tokens and pairs: frequency, association and change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from chatterlens.functions.columns import exprs, sql_string
from chatterlens.functions.moments import population_sd, wide
from chatterlens.functions.text import phrase_key
from chatterlens.operators.joins import lookup
from chatterlens.operators.ordering import RunningAggregate, running_overall, top_rows
from chatterlens.operators.posts import USER_ID, active_days, with_valid_day
from chatterlens.operators.tokens import MAX_DISTANCE, pair_occurrences, tokenize
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import TRACKED_KEYWORD, StopWords


def token_counts(tokenized: DataFrame) -> DataFrame:
    """Return each token's total occurrences (``count``) and document frequency (``n_posts``)."""
    # Append each post's distinct tokens to its token array to get both counts in one aggregation.
    exploded = tokenized.selectExpr(
        "size(tokens) AS length", "concat(tokens, array_distinct(tokens)) AS listed"
    ).selectExpr("length", "posexplode_outer(listed) AS (place, token)")
    return (
        exploded.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(
            *exprs(
                "count_if(place < length) AS count",
                "count_if(place >= length) AS n_posts",
            )
        )
    )


def ranked_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Rank tokens by descending count and add their cumulative share of all occurrences."""
    counts = materialize(token_counts(tokenized))
    total_count = counts.selectExpr("sum(count)").scalar()
    ranked = running_overall(
        counts,
        [desc("count"), "token"],
        ahead=RunningAggregate("sum", "1"),
        covered=RunningAggregate("sum", "count"),
    )
    return ranked.select(
        "token",
        expr("ahead + 1 AS rank"),
        "count",
        "n_posts",
        (expr("covered + count") / total_count).alias("cumulative_share"),
    )


def distance_profiles(tokenized: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute Smadja's histogram, spread and strength for pairs seen at least ``min_count`` times.

    ``n1`` to ``n4`` count the occurrences at each distance and ``spread`` is their variance.
    ``strength`` is the z-score of the pair's count among all pairs with the same first word.
    """
    distances = range(1, MAX_DISTANCE + 1)
    bins = [f"n{distance}" for distance in distances]
    histograms = materialize(
        pair_occurrences(tokenized)
        .groupBy("first_word", "second_word")
        .agg(
            *exprs(
                "count(*) AS count",
                *(f"count_if(distance = {d}) AS n{d}" for d in distances),
            )
        )
    )
    aggs = exprs(
        "count(*) AS n",
        "sum(count) AS total",
        f"sum({wide('count')} * count) AS squares",
    )
    first_word_stats = (
        histograms.groupBy("first_word")
        .agg(*aggs)
        .filter(f"total >= {min_count}")
        .select(
            "first_word",
            expr("total / n AS partner_mean"),
            population_sd("n", "total", "squares").alias("partner_sd"),
        )
    )
    sum_of_squares = " + ".join(
        f"pow({name} - count / {MAX_DISTANCE}, 2)" for name in bins
    )
    histogram = f"array({', '.join(bins)})"
    frequent_pairs = histograms.filter(f"count >= {min_count}")
    return lookup(
        frequent_pairs, materialize(first_word_stats), "first_word"
    ).selectExpr(
        "first_word",
        "second_word",
        *bins,
        f"int(array_position({histogram}, array_max({histogram}))) AS peak_distance",
        f"({sum_of_squares}) / {MAX_DISTANCE} AS spread",
        "try_divide(count - partner_mean, partner_sd) AS strength",
    )


def association_scores(
    tokenized: DataFrame, min_count: int = 5, min_lift: int = 2
) -> DataFrame:
    """Compute PMI, t-score and Dunning's log-likelihood for word pairs.

    A pair must occur at least ``min_count`` times and at least ``min_lift`` times as often as
    expected. The expected count under independence is ``a * b / n``, where ``n`` is the total
    number of pair occurrences and ``a`` and ``b`` are the marginal counts of the two words.
    """
    counts = materialize(
        pair_occurrences(tokenized).groupBy("first_word", "second_word").count()
    )
    unpivoted = counts.selectExpr(
        "stack(2, first_word, count, 0L, second_word, 0L, count) AS (word, as_first, as_second)"
    )
    marginals = materialize(
        unpivoted.groupBy("word")
        .agg(*exprs("sum(as_first) AS as_first", "sum(as_second) AS as_second"))
        .filter(f"greatest(as_first, as_second) >= {min_count}")
    )
    first_counts = marginals.selectExpr("word AS first_word", "as_first AS a")
    second_counts = marginals.selectExpr("word AS second_word", "as_second AS b")
    frequent_pairs = counts.filter(f"count >= {min_count}")
    pairs = lookup(
        lookup(frequent_pairs, first_counts, "first_word"), second_counts, "second_word"
    )
    total_count = counts.selectExpr("nvl(sum(count), 0)").first()[0]

    def log_likelihood_term(observed: str, row_total: str, column_total: str) -> str:
        ratio = f"double({observed}) * n / (double({row_total}) * ({column_total}))"
        return f"IF({observed} = 0, 0, ({observed}) * ln({ratio}))"

    terms = (
        log_likelihood_term("count", "a", "b"),
        log_likelihood_term("a - count", "a", "n - b"),
        log_likelihood_term("b - count", "n - a", "b"),
        log_likelihood_term("n - a - b + count", "n - a", "n - b"),
    )
    return (
        pairs.withColumn("phrases", phrase_key("first_word", "second_word"))
        .withColumn("n", lit(total_count))
        .filter(f"{wide('count')} * n >= {wide('a')} * b * {min_lift}")
        .selectExpr("*", "double(a) * b / n AS expected")
        .selectExpr(
            "phrases",
            "count",
            "expected",
            "log2(count / expected) AS pmi",
            "(count - expected) / sqrt(count) AS t_score",
            f"2 * ({' + '.join(terms)}) AS log_likelihood",
        )
    )


def keyword_neighbours(
    posts: DataFrame,
    stopwords: StopWords,
    keyword: str = TRACKED_KEYWORD,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """Return counts and offset statistics for words within ``radius`` tokens of the keyword."""
    is_keyword = f"token = {sql_string(keyword)}"
    keyword_positions = (
        f"array_compact(transform(tokens, (token, i) -> IF({is_keyword}, i, NULL)))"
    )
    indices = (
        f"sequence(greatest(at - {radius}, 0), least(at + {radius}, size(tokens) - 1))"
    )
    context = (
        f"transform({indices}, i -> named_struct('word', tokens[i], 'offset', i - at))"
    )
    neighbours = tokenize(posts.select("text"), stopwords.without(keyword)).selectExpr(
        f"flatten(transform({keyword_positions}, at -> {context})) AS seen"
    )
    # Add one null-offset marker per distinct word in a post; counting the markers gives n_posts.
    markers = "transform(array_distinct(seen.word), w -> named_struct('word', w, 'offset', NULL))"
    word_stats = (
        neighbours.selectExpr(f"inline(concat(seen, {markers}))")
        .filter(col("word") != keyword)
        .groupBy("word")
        .agg(
            *exprs(
                "count_if(offset < 0) AS n_before",
                "count_if(offset > 0) AS n_after",
                "count(offset) AS n",
                "sum(offset) AS total",
                "sum(offset * offset) AS squares",
                "count_if(offset IS NULL) AS n_posts",
            )
        )
    )
    return word_stats.select(
        "word",
        "n_before",
        "n_after",
        expr("total / n AS mean_offset"),
        population_sd("n", "total", "squares").alias("sd_offset"),
        "n_posts",
    )


def fastest_growing_pairs(
    posts: DataFrame, stopwords: StopWords, min_authors: int = 3, k: int = 25
) -> DataFrame:
    """Return each day's top ``k`` adjacent pairs by day-over-day growth in distinct authors."""
    texts = (
        with_valid_day(posts)
        .selectExpr("day", USER_ID, "text")
        .filter("user_id IS NOT NULL")
    )
    bigrams = pair_occurrences(tokenize(texts, stopwords), max_distance=1)
    daily = bigrams.groupBy("phrases", "day").agg(
        expr("count(DISTINCT user_id) AS n_authors")
    )
    window = "OVER (PARTITION BY phrases ORDER BY day)"
    prev_count = f"IF(lag(day) {window} = day - 1, lag(n_authors) {window}, 0) AS previous_authors"
    trending = (
        daily.selectExpr("*", prev_count)
        .filter(f"n_authors >= {min_authors} AND n_authors > previous_authors")
        .join(active_days(posts).selectExpr("day + 1 AS day"), "day", "left_semi")
        .selectExpr("*", "(n_authors + 1) / (previous_authors + 1) AS growth")
    )
    top = top_rows(
        trending, [desc("growth"), desc("n_authors"), "phrases"], k, per=["day"]
    )
    return top.select(
        "day", "rank", "phrases", "n_authors", "previous_authors", "growth"
    )
