"""Author analytics: profile history, posting patterns, client applications and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from chatterlens.functions.clock import DASHBOARD_OFFSET_MS, DAY_MS, HOUR_MS
from chatterlens.functions.columns import exprs
from chatterlens.functions.moments import population_sd, variation_coefficient, wide
from chatterlens.functions.text import client_app, mentioned_handles
from chatterlens.operators.joins import shuffle_join
from chatterlens.operators.ordering import (
    BLOCK_MS,
    RunningAggregate,
    running_by_key,
    top_rows,
)
from chatterlens.operators.posts import (
    REPOSTED_ID,
    USER_ID,
    with_valid_day,
    deduplicate_posts,
    with_valid_millis,
)
from chatterlens.sources.scratch import materialize


def profile_versions(posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's screen name and location."""
    snapshots = materialize(
        with_valid_millis(posts)
        .selectExpr(
            USER_ID, "millis", "struct(user.screen_name, user.location) AS profile"
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "millis")
        .agg(expr("max(profile) AS profile"))
    )
    previous_snapshot = RunningAggregate("max", "struct(millis, profile)")
    changes = materialize(
        running_by_key(snapshots, "user_id", "millis", previous=previous_snapshot)
        .filter("previous.profile IS DISTINCT FROM profile")
        .drop("previous")
    )
    versions = running_by_key(
        changes,
        "user_id",
        "millis",
        earlier=RunningAggregate("sum", "1"),
        until=RunningAggregate("min", "millis", after=True),
    )
    return versions.selectExpr(
        "user_id",
        "int(earlier + 1) AS version",
        "profile.*",
        "timestamp_millis(millis) AS valid_from",
        "timestamp_millis(until) AS valid_to",
    )


def posting_regularity(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute post volume and inter-post gap statistics for authors with at least ``min_posts``.

    A ``gap_cov`` near 0 indicates posting at fixed intervals. Gaps are summed within short time
    blocks and then across blocks, so no task sorts all posts of a high-volume author.
    """
    timestamp_counts = (
        deduplicate_posts(with_valid_millis(posts), USER_ID, REPOSTED_ID, "millis")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "millis")
        .agg(*exprs("count(*) AS n_posts", "count(reposted_id) AS n_reposts"))
        .selectExpr("*", f"millis div {BLOCK_MS} AS block")
    )
    block_stats = (
        timestamp_counts.selectExpr(
            "*",
            "millis - lag(millis) OVER (PARTITION BY user_id, block ORDER BY millis) AS gap",
        )
        .groupBy("user_id", "block")
        .agg(
            *exprs(
                "sum(n_posts) AS n_posts",
                "sum(n_reposts) AS n_reposts",
                "min(millis) AS first",
                "max(millis) AS last",
                f"nvl(sum({wide('gap')} * gap), 0) AS squares",
            )
        )
    )
    author_stats = (
        block_stats.selectExpr(
            "*", "lag(last) OVER (PARTITION BY user_id ORDER BY block) AS before"
        )
        .groupBy("user_id")
        .agg(
            *exprs(
                "sum(n_posts) AS n_posts",
                f"int(count_if(first div {DAY_MS} IS DISTINCT FROM before div {DAY_MS})) AS n_days",
                "sum(n_reposts) / sum(n_posts) AS repost_share",
                "max(last) - min(first) AS total",
                f"sum(squares + nvl({wide('first - before')} * (first - before), 0)) AS squares",
            )
        )
        .filter(f"n_posts >= {max(min_posts, 2)}")
    )
    gap_stats = author_stats.select(
        "user_id",
        "n_posts",
        "n_days",
        "repost_share",
        expr("total / (n_posts - 1) / 1000 AS mean_gap"),
        (population_sd("n_posts - 1", "total", "squares") / 1000).alias("sd_gap"),
    )
    return gap_stats.withColumn("gap_cov", variation_coefficient("sd_gap", "mean_gap"))


def most_mentioned(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` handles by the number of distinct authors mentioning them."""
    mentions = with_valid_day(posts).select(
        "day", expr(USER_ID), explode(mentioned_handles("text")).alias("handle")
    )
    daily_counts = mentions.groupBy("day", "handle").agg(
        *exprs("count(DISTINCT user_id) AS n_authors", "count(*) AS n_posts")
    )
    top_handles = top_rows(
        daily_counts, [desc("n_authors"), desc("n_posts"), "handle"], k, per=["day"]
    )
    return top_handles.select("day", "rank", "handle", "n_authors", "n_posts")


def app_shares(posts: DataFrame) -> DataFrame:
    """Compute post and author counts, post share and repost share per client application."""
    valid_posts = posts.filter("id_str IS NOT NULL")
    # ``source`` has low cardinality, so aggregate before parsing it.
    by_source = valid_posts.groupBy("source", expr(USER_ID)).agg(
        *exprs("count(*) AS n_posts", "count(retweeted_status.id_str) AS n_reposts")
    )
    app_stats = by_source.groupBy(client_app("source").alias("app")).agg(
        *exprs(
            "sum(n_posts) AS n_posts",
            "count(DISTINCT user_id) AS n_authors",
            "sum(n_reposts) / sum(n_posts) AS repost_share",
        )
    )
    share = col("n_posts") / valid_posts.selectExpr("count(*)").scalar()
    return app_stats.select(
        "app", "n_posts", "n_authors", share.alias("share"), "repost_share"
    )


def local_activity(
    posts: DataFrame, assumed_offset_ms: int = DASHBOARD_OFFSET_MS
) -> DataFrame:
    """Count posts by weekday (Monday is 1) and hour in each author's local time."""
    local_millis = f"(millis + nvl(utc_offset * 1000L, {assumed_offset_ms}))"
    return (
        with_valid_millis(posts)
        .selectExpr("millis", "user.utc_offset", USER_ID)
        .selectExpr(
            "*",
            f"weekday(date_from_unix_date(int(floor({local_millis} / {DAY_MS})))) + 1 AS weekday",
            f"int(pmod({local_millis}, {DAY_MS}) div {HOUR_MS}) AS local_hour",
        )
        .groupBy("weekday", "local_hour")
        .agg(
            *exprs(
                "count(*) AS n_posts",
                "count(*) - count(utc_offset) AS n_assumed",
                "count(DISTINCT user_id) AS n_authors",
            )
        )
    )


def cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute daily retention for author cohorts, grouped by the day of their first post.

    ``n_active`` counts authors who post on a day, and ``n_remaining`` those who post then or later.
    """
    author_days = with_valid_day(posts).selectExpr(USER_ID, "day").dropna().distinct()
    author_window = "OVER (PARTITION BY user_id)"
    day_bounds = (
        f"min(day) {author_window} AS cohort_day",
        f"max(day) {author_window} AS last",
    )
    counts = materialize(
        author_days.selectExpr("day", *day_bounds)
        .groupBy("cohort_day", "day")
        .agg(*exprs("count(*) AS n_active", "count_if(day = last) AS n_leaving"))
    )
    # The date spine gives each cohort a row for every later day. Its size is bounded by the dates.
    date_spine = counts.selectExpr("collect_set(day)").scalar()
    cohorts = counts.filter("day = cohort_day").selectExpr(
        "cohort_day", "n_active AS cohort_size"
    )
    grid = (
        cohorts.withColumn("days", date_spine)
        .withColumn("day", explode("days"))
        .drop("days")
    )
    dense_counts = shuffle_join(
        grid.filter("day >= cohort_day"), counts, ["cohort_day", "day"], "left"
    )
    return dense_counts.fillna(0).selectExpr(
        "cohort_day",
        "day",
        "datediff(day, cohort_day) AS days_since",
        "cohort_size",
        "n_active",
        "sum(n_leaving) OVER (PARTITION BY cohort_day ORDER BY day DESC) AS n_remaining",
        "n_active / cohort_size AS retention",
    )
