"""Common post and message transformations used by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode

from chatterlens.functions.clock import (
    epoch_millis,
    event_time,
    is_epoch_millis,
    shift_zone,
    utc_day,
)
from chatterlens.functions.columns import exprs
from chatterlens.functions.payloads import integer_digits, parse_post
from chatterlens.schemas import STREAM_FIELDS, Fields, select_fields

USER_ID = "user.id_str AS user_id"
REPOSTED_ID = "retweeted_status.id_str AS reposted_id"
# Unpivots a parsed ``post`` into two rows: one for its own id and one for the id it deletes.
POSTED_AND_DELETED_IDS = (
    "stack(2, post.id_str, false, post.delete.status.id_str, true) AS (id_str, deleted)"
)


def with_computed(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter that uses it,
    but it never pushes such a filter through a generator. Generators also block nested column
    pruning, so select the required struct fields first.
    """
    return df.withColumn(name, explode(array(column)))


def with_post(df: DataFrame, fields: Fields, value_col: str = "msg_value") -> DataFrame:
    """Parse ``value_col`` into a ``post`` struct, or null if it is not a JSON object."""
    return with_computed(df, "post", parse_post(value_col, fields))


def message_posts(messages: DataFrame, *paths: str) -> DataFrame:
    """Return ``msg_offset``, ``msg_time`` and the given post fields; the rest are not parsed."""
    fields = select_fields(STREAM_FIELDS, paths) if paths else STREAM_FIELDS
    return with_post(messages, fields).select("msg_offset", "msg_time", "post.*")


def with_event_times(posts: DataFrame) -> DataFrame:
    """Add ``event_time`` in whole seconds and ``shifted_time`` in the dashboard's time zone."""
    timestamped = posts.withColumn(
        "event_time", event_time(epoch_millis("timestamp_ms"))
    )
    return timestamped.withColumn("shifted_time", shift_zone("event_time"))


def with_valid_millis(posts: DataFrame) -> DataFrame:
    """Filter to posts with a valid timestamp and add it as epoch ``millis``."""
    valid_posts = posts.filter(is_epoch_millis("timestamp_ms"))
    return valid_posts.selectExpr("*", "try_cast(timestamp_ms AS bigint) AS millis")


def with_valid_day(posts: DataFrame) -> DataFrame:
    """Filter to posts with a valid timestamp and add their UTC ``day``."""
    return with_valid_millis(posts).withColumn("day", utc_day("millis"))


def active_days(posts: DataFrame) -> DataFrame:
    """Return the distinct days with posts. One row per day is small enough to broadcast."""
    return broadcast(with_valid_day(posts).select("day").distinct())


def drop_null_text(posts: DataFrame) -> DataFrame:
    """Drop posts with null text. Empty strings are kept."""
    return posts.filter("text IS NOT NULL")


def without_reposts(posts: DataFrame) -> DataFrame:
    """Filter out reposts."""
    return posts.filter("retweeted_status.id_str IS NULL")


def deduplicate_posts(posts: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate posts by ``id_str``, taking the minimum non-null value of each field.

    ``fields`` are SQL expressions. Rows without an id are dropped.
    """
    projected = posts.filter("id_str IS NOT NULL").selectExpr("id_str", *fields)
    min_exprs = (f"min({name}) AS {name}" for name in projected.columns[1:])
    return projected.groupBy("id_str").agg(*exprs(*min_exprs))


def as_messages(posts: DataFrame) -> DataFrame:
    """Serialize each row as an unkeyed JSON message."""
    return posts.selectExpr("to_json(struct(*)) AS msg_value")


def ids_by_author(messages: DataFrame) -> DataFrame:
    """Emit the post id, keyed by author id, for each message with an integer ``id``."""
    posts = with_post(messages, {"id": "variant", "user": {"id_str": "string"}})
    keyed = posts.select(
        col("post.user.id_str").alias("msg_key"),
        integer_digits("post.id").alias("msg_value"),
    )
    return keyed.filter("msg_value IS NOT NULL")
