"""Reply and repost analysis: threads, cascades, response times and the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatterlens.functions.columns import exprs
from chatterlens.operators.graphs import find_roots
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.ordering import exact_percentiles
from chatterlens.operators.posts import (
    REPOSTED_ID,
    USER_ID,
    deduplicate_posts,
    with_valid_millis,
)
from chatterlens.sources.scratch import materialize

PARENT_ID = "in_reply_to_status_id_str AS parent"


def build_reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's ``root_id``, ``depth`` and ``thread_size``.

    The root is the first ID up the reply chain that has no parent or is missing from ``posts``;
    ``root_seen`` is false if it is missing. Posts whose reply chain leads to a cycle get nulls.
    """
    nodes = materialize(deduplicate_posts(posts, PARENT_ID).toDF("node", "parent"))
    replies = materialize(find_roots(nodes.filter("parent IS NOT NULL")))
    root_posts = nodes.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    thread_stats = materialize(
        replies.filter("root IS NOT NULL")
        .unionByName(root_posts)
        .groupBy("root")
        .agg(*exprs("min(depth) = 0 AS root_seen", "count(*) AS thread_size"))
    )
    threaded_posts = lookup(replies, thread_stats, "root", "left").unionByName(
        thread_stats.filter("root_seen").selectExpr("*", "root AS node", "0L AS depth")
    )
    return threaded_posts.selectExpr(
        "node AS id_str",
        "root AS root_id",
        "int(depth) AS depth",
        "root_seen",
        "thread_size",
    )


def summarise_repost_cascades(posts: DataFrame) -> DataFrame:
    """Return repost and author counts, follower reach and repost timing for each original post."""
    deduplicated = deduplicate_posts(
        with_valid_millis(posts), REPOSTED_ID, USER_ID, "user.followers_count", "millis"
    )
    reposts = materialize(deduplicated.filter("reposted_id IS NOT NULL").drop("id_str"))
    reach_stats = (
        reposts.groupBy("reposted_id", "user_id")
        .agg(
            expr("max(followers_count) FILTER (WHERE user_id IS NOT NULL) AS followers")
        )
        .groupBy("reposted_id")
        .agg(*exprs("count(user_id) AS n_authors", "nvl(sum(followers), 0) AS reach"))
    )
    time_percentiles = exact_percentiles(reposts, "reposted_id", "millis", (0, 50, 100))
    seen_ids = posts.selectExpr("id_str AS reposted_id", "true AS seen").distinct()
    cascades = shuffle_join(time_percentiles, reach_stats, "reposted_id")
    return shuffle_join(cascades, seen_ids, "reposted_id", "left").selectExpr(
        "reposted_id AS original_id",
        "n AS n_reposts",
        "n_authors",
        "reach",
        "timestamp_millis(p0) AS first_time",
        "timestamp_millis(p50) AS half_time",
        "timestamp_millis(p100) AS last_time",
        "seen IS NOT NULL AS original_seen",
    )


def response_times(posts: DataFrame) -> DataFrame:
    """Summarise each account's time to first reply on other accounts' posts."""
    deduplicated = deduplicate_posts(
        with_valid_millis(posts), PARENT_ID, USER_ID, "millis"
    )
    authored_posts = materialize(deduplicated.filter("user_id IS NOT NULL"))
    parent_posts = authored_posts.selectExpr(
        "id_str AS parent", "user_id AS asker", "millis AS asked_at"
    )
    reply_delays = (
        lookup(authored_posts.filter("parent IS NOT NULL"), parent_posts, "parent")
        .filter("user_id <> asker AND millis >= asked_at")
        .groupBy("user_id", "parent")
        .agg(expr("min(millis - asked_at) AS wait"))
    )
    return exact_percentiles(reply_delays, "user_id", "wait", (50, 90)).selectExpr(
        "user_id",
        "n AS n_answered",
        "mean / 1000 AS mean_seconds",
        "p50 / 1000 AS median_seconds",
        "p90 / 1000 AS p90_seconds",
    )


def extract_interactions(posts: DataFrame, *fields: str) -> DataFrame:
    """Return an edge per reply and per repost, from author (``node``) to target (``other``).

    Each edge includes the requested ``fields`` of the post. Self-interactions are excluded.
    """
    addressee_expr = "in_reply_to_user_id_str AS addressee"
    deduplicated = deduplicate_posts(
        posts, USER_ID, addressee_expr, REPOSTED_ID, *fields
    )
    authored_posts = materialize(
        deduplicated.filter("user_id IS NOT NULL").withColumnRenamed("user_id", "node")
    )
    reply_edges = authored_posts.selectExpr("node", "addressee AS other", *fields)
    reposts = authored_posts.filter("reposted_id IS NOT NULL").drop("addressee")
    authors = authored_posts.selectExpr("id_str AS reposted_id", "node AS other")
    repost_edges = lookup(reposts, authors, "reposted_id").select(
        "node", "other", *fields
    )
    return reply_edges.unionByName(repost_edges).filter("node <> other")


def account_links(posts: DataFrame) -> DataFrame:
    """Return distinct reply and repost edges from author (``node``) to target (``other``)."""
    return extract_interactions(posts).distinct()
