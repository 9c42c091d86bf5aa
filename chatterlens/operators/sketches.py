"""Approximate aggregations that use mergeable, bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg, lit

from chatterlens.functions.clock import HOUR_MS, period_start
from chatterlens.functions.columns import exprs
from chatterlens.operators.joins import lookup
from chatterlens.operators.ordering import RunningAggregate, running_overall
from chatterlens.operators.posts import USER_ID, with_valid_day, with_valid_millis
from chatterlens.operators.rules import match_rules
from chatterlens.operators.tokens import MAX_DISTANCE, pair_occurrences, tokenize
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

# HyperLogLog sketches of 2**14 registers take 16 KB and have a standard error of 0.8%.
HLL_BITS = 14

_MERGE_GROUPS = 256


def hourly_author_sketches(posts: DataFrame) -> DataFrame:
    """Count posts with an author per UTC hour and build an HLL ``sketch`` of those authors."""
    return (
        with_valid_millis(posts)
        .filter("user.id_str IS NOT NULL")
        .groupBy(period_start("millis", HOUR_MS).alias("hour_start"))
        .agg(
            *exprs(
                "count(*) AS n_posts",
                f"hll_sketch_agg(user.id_str, {HLL_BITS}) AS sketch",
            )
        )
    )


def trailing_authors(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate distinct authors per hour and over a trailing window of ``hours`` hours.

    ``sketches`` is the output of ``hourly_author_sketches``.
    """
    exploded = sketches.selectExpr("*", f"explode(sequence(0, {hours - 1})) AS ahead")
    target_hour = expr(
        "timestamp_seconds(unix_seconds(hour_start) + ahead * 3600) AS hour_start"
    )
    return (
        exploded.groupBy(target_hour)
        .agg(
            *exprs(
                "sum(n_posts) FILTER (WHERE ahead = 0) AS n_posts",
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE ahead = 0) AS authors",
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS authors_{hours}h",
            )
        )
        .filter("n_posts IS NOT NULL")
    )


def frequent_pairs(tokenized: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Find all pairs with a relative frequency of at least ``1 / inverse_support``.

    Uses a Misra-Gries sketch, which never undercounts and overcounts by less than half that
    threshold. Partial sketches are merged in two stages, so no task has to read them all.
    """
    max_tracked = 8 * inverse_support
    sketches = (
        pair_occurrences(tokenized)
        .selectExpr("phrases", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            *exprs(
                "count(*) AS n",
                f"approx_top_k_accumulate(phrases, {max_tracked}) AS sketch",
            )
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        *exprs(
            "sum(n) AS total_pairs",
            f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        )
    )
    return (
        merged.selectExpr(
            "total_pairs",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
        )
        .filter(f"count * {inverse_support} >= total_pairs")
        .selectExpr("item AS phrases", "count AS estimate", "total_pairs")
    )


def vocabulary_growth(posts: DataFrame, stopwords: StopWords) -> DataFrame:
    """Compute cumulative pair occurrences and approximate distinct tokens and pairs by day."""
    next_tokens = f"slice(tokens, place + 2, {MAX_DISTANCE})"
    daily = (
        tokenize(with_valid_day(posts).select("day", "text"), stopwords)
        .selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
        .selectExpr("day", "token", f"posexplode_outer({next_tokens}) AS (gap, next)")
        .groupBy("day")
        .agg(
            *exprs(
                "count(next) AS n",
                f"hll_sketch_agg(token, {HLL_BITS}) FILTER (WHERE nvl(gap, 0) = 0) AS tokens",
                f"hll_sketch_agg(nvl2(next, xxhash64(token, next), NULL), {HLL_BITS}) AS pairs",
            )
        )
    )
    # An unpartitioned window is safe here: it has one row per day regardless of post volume.
    running_window = Window.orderBy("day")
    return daily.select(
        "day",
        F.sum("n").over(running_window).alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("tokens").over(running_window)).alias(
            "distinct_tokens"
        ),
        hll_sketch_estimate(hll_union_agg("pairs").over(running_window)).alias(
            "distinct_pairs"
        ),
    )


def audience_overlap(
    posts: DataFrame, rules: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of rules with matched authors.

    The posts are reduced to one theta sketch per rule, and only those sketches are compared.
    """
    posts_with_author = posts.selectExpr(USER_ID, "text").filter("user_id IS NOT NULL")
    sketch = expr(f"theta_sketch_agg(xxhash64(user_id), {sketch_bits}) AS sketch")
    rule_sketches = match_rules(posts_with_author, rules).groupBy("rule_id").agg(sketch)
    indexed = materialize(
        running_overall(rule_sketches, ["rule_id"], place=RunningAggregate("sum", "1"))
    )
    rule_pairs = indexed.filter("place > 0").selectExpr(
        "rule_id AS rule_b",
        "sketch AS sketch_b",
        "explode(sequence(0, place - 1)) AS place",
    )
    union_size = f"theta_sketch_estimate(theta_union(sketch, sketch_b, {sketch_bits}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(sketch, sketch_b))"
    return lookup(rule_pairs, indexed, "place").selectExpr(
        "rule_id AS rule_a",
        "rule_b",
        f"{union_size} AS either_authors",
        f"least({intersection_size}, {union_size}) AS shared_authors",
    )
