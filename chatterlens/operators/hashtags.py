"""Hashtag co-occurrence and related keyword suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sort_array

from chatterlens.functions.columns import exprs
from chatterlens.functions.text import clean_words, hashtags
from chatterlens.operators.graphs import hop_distances
from chatterlens.operators.joins import lookup
from chatterlens.sources.scratch import materialize, materialize_with_row_id

WIDE_SET_TAGS = 24


def _count_tag_sets(posts: DataFrame, min_posts: int) -> tuple[DataFrame, DataFrame]:
    """Return the exploded distinct tag sets with post counts (``copies``), and ``uses`` per tag.

    A set is ``wide`` if it has more than ``WIDE_SET_TAGS`` tags and too few posts to make a pair
    frequent on its own. ``widest`` is the ID of the largest wide set containing a tag.
    """
    tag_sets = (
        posts.groupBy(sort_array(hashtags("text"))).count().toDF("tags", "copies")
    )
    set_members = materialize_with_row_id(tag_sets, "set_id").selectExpr(
        "set_id",
        "copies",
        "size(tags) AS set_size",
        f"size(tags) > {WIDE_SET_TAGS} AND copies < {min_posts} AS wide",
        "explode(tags) AS tag",
    )
    tag_counts = set_members.groupBy("tag").agg(
        *exprs(
            "sum(copies) AS uses",
            "max_by(set_id, set_size) FILTER (WHERE wide) AS widest",
        )
    )
    return set_members, materialize(tag_counts)


def _count_tag_pairs(
    set_members: DataFrame, tag_counts: DataFrame, min_posts: int
) -> DataFrame:
    """Return frequent tag pairs with counts of the posts containing both tags and either tag."""
    frequent_members = lookup(
        set_members.filter("set_size > 1"),
        tag_counts.filter(f"uses >= {min_posts}"),
        "tag",
    )
    candidates = (
        frequent_members.groupBy("set_id", "copies")
        .agg(expr("sort_array(collect_list(struct(tag, uses, widest))) AS tags"))
        .selectExpr("*", "posexplode(tags) AS (place, a)")
        .filter("a.widest IS DISTINCT FROM set_id")
        .selectExpr("copies", "a", "explode(slice(tags, place + 2, size(tags))) AS b")
        .groupBy(
            *exprs(
                "a.tag AS tag_a",
                "b.tag AS tag_b",
                "a.uses + b.uses AS uses",
                "a.widest",
            )
        )
        .agg(expr("sum(copies) AS listed"))
        .selectExpr("*", "widest || ' ' || tag_b AS membership")
    )
    wide_set_members = set_members.filter("wide").selectExpr(
        "set_id || ' ' || tag AS membership", "copies"
    )
    return (
        lookup(candidates, materialize(wide_set_members), "membership", "left")
        .selectExpr("*", "listed + nvl(copies, 0) AS n_posts")
        .filter(f"n_posts >= {min_posts}")
        .selectExpr("tag_a", "tag_b", "n_posts", "uses - n_posts AS n_either")
    )


def cooccurring_tags(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return hashtag pairs found in at least ``min_posts`` posts, with their Jaccard similarity.

    The result is exact without enumerating every pair in every post. Identical tag sets are
    processed once, and tags with fewer than ``min_posts`` uses are pruned. Pair generation also
    skips each tag's largest wide set: any frequent pair must occur in another set too, and the
    skipped count is added back with a lookup.
    """
    pairs = _count_tag_pairs(*_count_tag_sets(posts, min_posts), min_posts)
    return pairs.selectExpr(
        "tag_a", "tag_b", "n_posts", "n_posts / n_either AS jaccard"
    )


def related_tags(
    posts: DataFrame, rules: DataFrame, min_posts: int = 2, min_percent: int = 5
) -> DataFrame:
    """Return the hashtags reachable from each rule's keywords, with their distance in ``hops``.

    Two hashtags are adjacent if they co-occur in at least ``min_posts`` posts and their Jaccard
    similarity is at least ``min_percent`` percent.
    """
    set_members, tag_counts = _count_tag_sets(posts, min_posts)
    pairs = _count_tag_pairs(set_members, tag_counts, min_posts)
    edges = pairs.filter(f"100 * n_posts >= {min_percent} * n_either")
    keywords = rules.select("rule_id", explode(clean_words("track")).alias("tag"))
    start_nodes = lookup(keywords, tag_counts, "tag", "left_semi").selectExpr(
        "rule_id AS search", "tag AS node"
    )
    distances = hop_distances(
        start_nodes, edges.selectExpr("tag_a AS node", "tag_b AS other")
    )
    return distances.selectExpr("search AS rule_id", "node AS tag", "hops")
