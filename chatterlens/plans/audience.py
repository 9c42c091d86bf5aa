"""Queries on post authors, their conversations and their interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import authors, conversations, sketches
from chatterlens.operators.campaigns import coordinated_bursts
from chatterlens.operators.communities import find_communities
from chatterlens.operators.diffusion import trace_hashtags
from chatterlens.operators.graphs import page_rank
from chatterlens.sources.scratch import scratch_path
from chatterlens.sources.stores import ParquetStore
from chatterlens.sources.tables import read_stopword_table, read_table


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each author's screen name and location."""
    return authors.profile_versions(read_table(spark, data_dir, "posts"))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure frequent authors' posting volume and regularity to help detect automated accounts."""
    return authors.posting_regularity(read_table(spark, data_dir, "posts"))


def most_mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned handles per day."""
    return authors.most_mentioned(read_table(spark, data_dir, "posts"))


def client_app_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client application's share of posts."""
    return authors.app_shares(read_table(spark, data_dir, "posts"))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by weekday and hour in the author's local time."""
    return authors.local_activity(read_table(spark, data_dir, "posts"))


def approx_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hour and per trailing day from stored hourly sketches."""
    store = ParquetStore(spark, scratch_path(spark, "store"))
    posts = read_table(spark, data_dir, "posts")
    store.replace("author_sketches", sketches.hourly_author_sketches(posts))
    return sketches.trailing_authors(store.read("author_sketches"))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reach and speed of each repost cascade."""
    return conversations.summarise_repost_cascades(read_table(spark, data_dir, "posts"))


def reply_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time statistics for each account's replies to other accounts."""
    return conversations.response_times(read_table(spark, data_dir, "posts"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post to the root of its reply thread, at any depth."""
    return conversations.build_reply_threads(read_table(spark, data_dir, "posts"))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the reply and repost graph."""
    edges = conversations.account_links(read_table(spark, data_dir, "posts"))
    return page_rank(edges).withColumnRenamed("node", "user_id")


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts in the reply and repost graph."""
    edges = conversations.account_links(read_table(spark, data_dir, "posts"))
    return find_communities(edges).withColumnRenamed("node", "user_id")


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of authors grouped by their first active day."""
    return authors.cohort_retention(read_table(spark, data_dir, "posts"))


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hashtag adoption to its immediate source and its originating account."""
    return trace_hashtags(read_table(spark, data_dir, "posts"))


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which many accounts post the same normalised text, excluding reposts.

    Covers posts from both the feed and search results.
    """
    searched_posts = read_table(spark, data_dir, "searched_posts").drop("hit_id")
    posts = read_table(spark, data_dir, "posts").unionByName(searched_posts)
    return coordinated_bursts(posts, read_stopword_table(spark, data_dir))
