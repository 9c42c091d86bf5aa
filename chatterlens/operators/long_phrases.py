"""Phrases beyond two words: frequent n-grams, multiword phrase detection and word pair clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, struct

from chatterlens.functions.columns import exprs
from chatterlens.functions.moments import scaled_variance, variance_sort_key, wide
from chatterlens.functions.text import phrase_words
from chatterlens.operators.collocations import SUM_COLUMNS, distance_sums
from chatterlens.operators.graphs import connected_components
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.posts import USER_ID, without_reposts
from chatterlens.operators.tokens import pair_occurrences, tokenize
from chatterlens.sources.scratch import IterationState, materialize
from chatterlens.sources.stopwords import StopWords


def frequent_ngrams(
    posts: DataFrame,
    stopwords: StopWords,
    min_length: int = 3,
    max_length: int = 6,
    min_authors: int = 3,
) -> DataFrame:
    """Return the n-grams used by at least ``min_authors`` authors, excluding reposts.

    An n-gram is dropped if it only ever occurs inside one longer n-gram. The longer n-gram has
    the same authors, as does every n-gram in between, so it is enough to compare each frequent
    n-gram with its prefix and suffix of length n - 1.
    """
    texts = (
        without_reposts(posts).selectExpr(USER_ID, "text").filter("user_id IS NOT NULL")
    )
    token_windows = (
        materialize(tokenize(texts, stopwords).drop("text"))
        .selectExpr("*", "posexplode(tokens) AS (place, token)")
        .filter(f"place + {min_length} <= size(tokens)")
        .selectExpr(
            "user_id",
            f"xxhash64(slice(tokens, place + 1, {min_length})) AS opening",
            f"slice(tokens, place + 1, {max_length}) AS tokens",
        )
    )
    # Prune early: an n-gram is no more frequent than its prefix, and most prefixes are rare.
    frequent_prefixes = (
        token_windows.groupBy("opening")
        .count()
        .filter(f"count >= {min_authors}")
        .drop("count")
    )
    ngrams = (
        lookup(token_windows, materialize(frequent_prefixes), "opening", "left_semi")
        .selectExpr("*", f"explode(sequence({min_length}, size(tokens))) AS length")
        .selectExpr("user_id", "concat_ws(' ', slice(tokens, 1, length)) AS phrase")
    )
    ngram_counts = materialize(
        ngrams.groupBy("phrase")
        .agg(*exprs("count(*) AS count", "count(DISTINCT user_id) AS n_authors"))
        .filter(f"n_authors >= {min_authors}")
        .selectExpr(
            "phrase", "size(split(phrase, ' ')) AS n_tokens", "count", "n_authors"
        )
    )
    prefix_suffix_expr = "substring_index(phrase, ' ', n_tokens - 1), substring_index(phrase, ' ', 1 - n_tokens)"
    subphrases = ngram_counts.selectExpr(
        f"explode(array({prefix_suffix_expr})) AS phrase", "count"
    ).distinct()
    closed_ngrams = shuffle_join(
        ngram_counts, subphrases, ["phrase", "count"], "left_anti"
    )
    return closed_ngrams.select(*ngram_counts.columns)


def _find_mergeable_pairs(unit_positions: DataFrame, min_count: int) -> DataFrame:
    """Return each adjacent ``pair`` with count >= ``min_count`` and Dice coefficient >= 0.5."""
    # Pairs are tab-separated, so units and pairs can be counted together and separated afterwards.
    counts = materialize(
        unit_positions.selectExpr("explode(array(unit, pair)) AS item")
        .filter("item IS NOT NULL")
        .groupBy("item")
        .count()
        .filter(f"count >= {min_count}")
    )
    pairs = counts.filter(r"contains(item, '\t')").selectExpr(
        "item AS pair", "count AS together", r"explode(split(item, '\t')) AS item"
    )
    return (
        lookup(pairs, counts, "item")
        .groupBy("pair", "together")
        .agg(expr("sum(count) AS apart"))
        .filter("4 * together >= apart")
        .select("pair")
    )


def _merge_adjacent_units(texts: DataFrame, min_count: int) -> DataFrame:
    """Run one merge pass of ``detect_multiword_phrases`` over ``text_id`` and ``units``."""
    unit_positions = texts.selectExpr(
        "*", "posexplode(units) AS (place, unit)"
    ).selectExpr(
        "text_id", "place", "unit", r"concat(unit, '\t', get(units, place + 1)) AS pair"
    )
    mergeable_pairs = materialize(_find_mergeable_pairs(unit_positions, min_count))
    merge_positions = (
        lookup(
            unit_positions.drop("unit").filter("pair IS NOT NULL"),
            mergeable_pairs,
            "pair",
            "left_semi",
        )
        .groupBy("text_id")
        .agg(expr("sort_array(collect_list(place)) AS joints"))
    )
    # Flag each unit that can merge with the next. Merges apply left to right and cannot overlap,
    # so each "11" becomes "10".
    gap_expr = "joint - nvl(get(joints, i - 1), -1) - 1"
    flags_expr = f"concat_ws('', transform(joints, (joint, i) -> repeat('0', {gap_expr}) || '1'))"
    merge_mask_expr = f"split(replace({flags_expr}, '11', '10'), '')"
    delimited_units_expr = rf"zip_with(units, {merge_mask_expr}, (unit, flag) -> unit || IF(flag = '1', ' ', '\t'))"
    merged_units_expr = (
        rf"array_remove(split(concat_ws('', {delimited_units_expr}), '\t'), '')"
    )
    return shuffle_join(texts, merge_positions, "text_id", "left").selectExpr(
        "text_id", f"IF(joints IS NULL, units, {merged_units_expr}) AS units"
    )


def detect_multiword_phrases(
    posts: DataFrame, stopwords: StopWords, passes: int = 3, min_count: int = 5
) -> DataFrame:
    """Detect phrases by iteratively merging adjacent tokens or phrases that usually co-occur.

    Reposts are excluded and texts are deduplicated. A pair is merged if it occurs at least
    ``min_count`` times with a Dice coefficient of at least 0.5. Each pass can double phrase length.
    """
    tokenized = tokenize(without_reposts(posts).select("text").distinct(), stopwords)
    text_state = IterationState(
        tokenized.selectExpr(
            "monotonically_increasing_id() AS text_id", "tokens AS units"
        )
    )
    for _ in range(passes):
        text_state.advance(_merge_adjacent_units(text_state.rows, min_count))
    phrases = text_state.rows.selectExpr("explode(units) AS phrase").filter(
        "contains(phrase, ' ')"
    )
    phrase_counts = phrases.groupBy("phrase").count()
    return phrase_counts.selectExpr(
        "phrase", "size(split(phrase, ' ')) AS n_tokens", "count"
    )


def cluster_pairs(
    posts: DataFrame, stopwords: StopWords, min_count: int = 5
) -> DataFrame:
    """Cluster strongly associated pairs that share words, directly or transitively.

    A pair qualifies if the standard deviation of its word distance is below 0.5, and its count is
    at least ``min_count`` and at least 10% of each word's count. Each cluster is labelled with its
    lowest-variance pair.
    """
    tokenized = materialize(tokenize(posts.select("text"), stopwords).select("tokens"))
    occurrences = tokenized.selectExpr("explode(tokens) AS word")
    word_counts = occurrences.groupBy("word").agg(expr("count(*) AS uses"))
    low_variance_pairs = distance_sums(pair_occurrences(tokenized)).filter(
        f"count >= {min_count} AND 4 * {scaled_variance(*SUM_COLUMNS)} < {wide('count')} * count"
    )
    first_word, second_word = phrase_words("phrases")
    pairs_by_word = materialize(low_variance_pairs).withColumn(
        "word", explode(array(first_word, second_word))
    )
    strong_pairs = materialize(
        lookup(pairs_by_word, materialize(word_counts), "word")
        .groupBy("phrases", *SUM_COLUMNS)
        .agg(expr("max(uses) AS uses"))
        .filter("10 * count >= uses")
        .withColumns({"node": first_word, "other": second_word})
    )
    word_components = connected_components(strong_pairs.select("node", "other"))
    clustered_pairs = materialize(lookup(strong_pairs, word_components, "node"))
    sort_key = struct(variance_sort_key(*SUM_COLUMNS), expr("-count"), "phrases")
    clusters = clustered_pairs.groupBy("component").agg(
        F.min(sort_key)["phrases"].alias("family"), expr("count(*) AS n_pairs")
    )
    cluster_sizes = word_components.groupBy("component").agg(
        expr("count(*) AS n_words")
    )
    cluster_stats = materialize(shuffle_join(clusters, cluster_sizes, "component"))
    return lookup(
        clustered_pairs.select("phrases", "component"), cluster_stats, "component"
    ).drop("component")
