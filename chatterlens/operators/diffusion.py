"""Hashtag diffusion across the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr

from chatterlens.functions.text import hashtags
from chatterlens.operators.conversations import extract_interactions
from chatterlens.operators.graphs import find_roots
from chatterlens.operators.joins import even_lookup, lookup
from chatterlens.operators.posts import USER_ID, deduplicate_posts, with_valid_millis
from chatterlens.sources.scratch import materialize


def _first_tag_uses(posts: DataFrame) -> DataFrame:
    """Materialize each user's first use of each tag, with ``"<tag> <user_id>"`` as ``node``."""
    deduplicated = deduplicate_posts(posts, USER_ID, "millis", "text").filter(
        "user_id IS NOT NULL"
    )
    tag_uses = deduplicated.select(
        explode(hashtags("text")).alias("tag"), "user_id", "millis"
    )
    first_uses = tag_uses.groupBy("tag", "user_id").agg(expr("min(millis) AS adopted"))
    return materialize(first_uses.selectExpr("*", "tag || ' ' || user_id AS node"))


def _find_adoption_sources(adoptions: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each adoption's ``parent``: the latest earlier adoption by an already linked account.

    Each edge is joined only to the tags of its endpoint with fewer tags. This avoids a
    tags-by-edges cross product for accounts that have many of both.
    """
    tag_counts = materialize(adoptions.groupBy("user_id").count())
    edges_with_counts = lookup(edges, tag_counts.toDF("node", "own_tags"), "node")
    edges_with_counts = lookup(
        edges_with_counts, tag_counts.toDF("other", "other_tags"), "other"
    )
    oriented_edges = edges_with_counts.selectExpr(
        "linked",
        "own_tags <= other_tags AS forward",
        "IF(forward, node, other) AS user_id",
        "IF(forward, other, node) AS partner",
    )
    candidates = lookup(oriented_edges, adoptions, "user_id").selectExpr(
        "linked",
        "forward",
        "struct(adopted, node) AS near",
        "tag || ' ' || partner AS far_node",
    )
    partner_adoptions = adoptions.selectExpr(
        "node AS far_node", "struct(adopted, node) AS far"
    )
    adoption_pairs = lookup(candidates, partner_adoptions, "far_node").selectExpr(
        "linked", "IF(forward, near, far) AS heir", "IF(forward, far, near) AS source"
    )
    eligible_pairs = adoption_pairs.filter(
        "linked <= heir.adopted AND source.adopted < heir.adopted"
    )
    latest_source_expr = "min_by(source.node, (-source.adopted, source.node)) AS parent"
    return materialize(
        eligible_pairs.groupBy("heir.node").agg(expr(latest_source_expr))
    )


def trace_hashtags(posts: DataFrame) -> DataFrame:
    """Trace each account's adoption of a hashtag to its immediate source and its origin.

    The source is the most recent earlier adopter among the accounts this one had replied to or
    reposted by then. ``origin_size`` counts the accounts with the same origin.
    """
    adoptions = _first_tag_uses(with_valid_millis(posts))
    interactions = extract_interactions(with_valid_millis(posts), "millis")
    edges = interactions.groupBy("node", "other").agg(expr("min(millis) AS linked"))
    sources = _find_adoption_sources(adoptions, edges)
    traced = even_lookup(adoptions, sources, "node", "left")
    traced = even_lookup(traced, materialize(find_roots(sources)), "node", "left")
    traced = materialize(traced.withColumn("root", coalesce("root", "node")))
    return lookup(
        traced, materialize(traced.groupBy("root").count()), "root"
    ).selectExpr(
        "tag",
        "user_id",
        "timestamp_millis(adopted) AS adopted_at",
        "substr(parent, length(tag) + 2) AS source_id",
        "substr(root, length(tag) + 2) AS origin_id",
        "int(nvl(depth, 0)) AS depth",
        "count AS origin_size",
    )
