"""Data quality queries on the topic and archive: parsing, late data, outages and data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import archive_audit, feed_health
from chatterlens.operators.posts import (
    REPOSTED_ID,
    USER_ID,
    message_posts,
    with_event_times,
)
from chatterlens.sources.tables import read_table, spread

_DECODED_FIELDS = (
    "id",
    "id_str",
    "text",
    "lang",
    "user.id_str",
    "retweeted_status.id_str",
    "truncated",
    "favorite_count",
    "timestamp_ms",
)


def parse_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post topic message with the streaming schema and add its event time."""
    posts = message_posts(
        read_table(spark, data_dir, "post_messages"), *_DECODED_FIELDS
    )
    return with_event_times(posts).selectExpr(
        "msg_offset",
        "id",
        "id_str",
        "text",
        "lang",
        USER_ID,
        REPOSTED_ID,
        "truncated",
        "favorite_count",
        "event_time",
        "shifted_time",
    )


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late posts that the per-minute aggregation could drop at each watermark delay."""
    return feed_health.late_data_losses(read_table(spark, data_dir, "post_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages from gaps in message arrivals and count the posts each one delayed."""
    return feed_health.find_outages(read_table(spark, data_dir, "post_messages"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency between post creation and arrival."""
    return feed_health.arrival_delays(read_table(spark, data_dir, "post_messages"))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, completion status and duplicate counts for each archive file."""
    return archive_audit.audit_files(read_table(spark, data_dir, "archive_lines"))


def archive_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's observed schema: each field and type, its frequency and first file."""
    return archive_audit.profile_schema(
        spread(read_table(spark, data_dir, "archive_lines"))
    )


def topic_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are missing, extra, duplicated or in an unfinished file in the archive."""
    messages = read_table(spark, data_dir, "post_messages")
    return archive_audit.reconcile(
        messages, read_table(spark, data_dir, "archive_lines")
    )


def archive_pending_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive files that must be rewritten to purge posts with deletion notices."""
    messages = read_table(spark, data_dir, "post_messages")
    return archive_audit.find_pending_deletions(
        messages, read_table(spark, data_dir, "archive_lines")
    )


def withheld_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the per-minute counts for posts that rate limit notices report as withheld."""
    return feed_health.corrected_counts(read_table(spark, data_dir, "post_messages"))
