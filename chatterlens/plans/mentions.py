"""Mention volume, keyword rule, hashtag and geolocation queries on the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.functions.clock import minute_of_day
from chatterlens.functions.payloads import encode_count
from chatterlens.operators import hashtags, places, sketches, volume
from chatterlens.operators.posts import with_event_times
from chatterlens.operators.rules import match_rules, rule_accuracy
from chatterlens.sources.tables import read_corpus, read_posts_and_rules, read_table


def mention_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-minute mention counts in batch, using the streaming job's output format."""
    counts = volume.mention_counts(
        with_event_times(read_table(spark, data_dir, "posts"))
    )
    return counts.withColumns(
        {"minute_of_day": minute_of_day("window_end"), "value": encode_count()}
    )


def mention_series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute time series and flag spikes against a trailing baseline."""
    return volume.minute_series(read_table(spark, data_dir, "posts"))


def spike_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top phrases contributing to each spike in mention volume."""
    return volume.top_spike_pairs(*read_corpus(spark, data_dir))


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and distinct post and author counts by hour, by day and overall."""
    return volume.volume_rollup(read_table(spark, data_dir, "posts"))


def track_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching keyword rule, with the alternative that matched."""
    posts, rules = read_posts_and_rules(spark, data_dir)
    matches = match_rules(posts.select("id_str", "text"), rules)
    return matches.select("rule_id", "id_str", "alternative")


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword rule's daily share of matched posts."""
    return volume.rule_shares(*read_posts_and_rules(spark, data_dir))


def rule_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword rule's precision and recall against manual relevance labels."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("posts", "post_labels", "track_rules")
    )
    return rule_accuracy(*tables)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of keyword rules."""
    return sketches.audience_overlap(*read_posts_and_rules(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for hashtag pairs."""
    return hashtags.cooccurring_tags(read_table(spark, data_dir, "posts"))


def keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional hashtags for each rule by traversing the co-occurrence graph."""
    return hashtags.related_tags(*read_posts_and_rules(spark, data_dir))


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial clusters of geotagged posts."""
    return places.hotspots(read_table(spark, data_dir, "posts"))


def post_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each post by its coordinates, falling back to the author's profile location."""
    return places.geolocate(read_table(spark, data_dir, "posts"))
