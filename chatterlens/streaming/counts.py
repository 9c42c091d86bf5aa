"""Streaming mention counts over event-time windows, and their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.clock import DASHBOARD_OFFSET_MS
from chatterlens.functions.payloads import JSON_TIME_OPTIONS, encode_count
from chatterlens.operators.arrival import POSITION_COLUMNS, newest, with_partition
from chatterlens.operators.posts import message_posts, with_event_times
from chatterlens.operators.volume import (
    offset_tumbling_window,
    parse_count_messages,
    count_by_window,
    mention_counts,
)
from chatterlens.sources.topics import Topic
from chatterlens.sources.upserts import UpsertTable
from chatterlens.streaming.runner import StreamRun

_WINDOW_COLUMNS = ("window_start", "window_end")


def live_counts(
    messages: DataFrame,
    minutes: int = 1,
    tolerance: str = "1 minute",
    offset_ms: int = DASHBOARD_OFFSET_MS,
) -> DataFrame:
    """Count posts per window, including duplicates.

    ``tolerance`` is the watermark delay. Once the watermark passes the end of a window, its state
    is evicted and late posts for it are dropped, except in complete mode, which retains all state.
    """
    events = with_event_times(message_posts(messages, "timestamp_ms")).dropna(
        subset="event_time"
    )
    return mention_counts(
        events.withWatermark("event_time", tolerance), minutes, offset_ms
    )


def live_unique_counts(
    messages: DataFrame,
    minutes: int = 1,
    tolerance: str = "1 minute",
    offset_ms: int = DASHBOARD_OFFSET_MS,
) -> DataFrame:
    """Count posts like ``live_counts``, deduplicating by id and event-time second.

    An id stays in state until its window closes. Deduplication uses ``groupBy``, which unlike
    ``dropDuplicates`` merges duplicates before the shuffle. Supports append mode only.
    """
    events = with_event_times(message_posts(messages, "id_str", "timestamp_ms"))
    unique_posts = (
        events.dropna(subset=["id_str", "event_time"])
        .withWatermark("event_time", tolerance)
        .groupBy(
            offset_tumbling_window(minutes, offset_ms),
            "id_str",
            unix_seconds("event_time"),
        )
        .count()
    )
    return count_by_window(unique_posts, offset_ms)


def publish_counts(
    counts: DataFrame, topic: Topic, runner: StreamRun, output_mode: str = "append"
) -> StreamingQuery:
    """Publish counts as JSON, keyed by window start so that each window maps to one partition.

    ``append`` emits each window once, when it closes. ``update`` emits the windows that a batch
    changed. ``complete`` emits all windows after every batch.
    """
    key = unix_millis("window_start").cast("string").alias("msg_key")
    return runner.to_topic(
        counts.select(key, encode_count().alias("msg_value")), topic, output_mode
    )


def print_counts(
    counts: DataFrame, runner: StreamRun, output_mode: str = "update"
) -> StreamingQuery:
    """Print window counts to the console as JSON, for manual monitoring."""
    return runner.to_console(counts.select(encode_count().alias("value")), output_mode)


def write_count_files(
    counts: DataFrame, path: str, runner: StreamRun
) -> StreamingQuery:
    """Append closed windows to JSON-lines files with the fields start, end and count."""
    return runner.to_files(
        counts.toDF("start", "end", "count"), path, "json", **JSON_TIME_OPTIONS
    )


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the window counts written by ``write_count_files``."""
    counts = spark.read.json(
        path, schema="start timestamp, end timestamp, count bigint"
    )
    return counts.toDF("window_start", "window_end", "count")


def count_series(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the count and position of each window's latest message."""
    return UpsertTable(
        spark, path, _WINDOW_COLUMNS, lambda df: newest(df, _WINDOW_COLUMNS)
    )


def consume_counts(
    messages: DataFrame, series_table: UpsertTable, runner: StreamRun
) -> StreamingQuery:
    """Upsert messages from the count topic into a ``count_series`` table."""
    counts = parse_count_messages(with_partition(messages)).select(
        *_WINDOW_COLUMNS, "count", *POSITION_COLUMNS
    )
    return runner.for_each_batch(counts, series_table.add)
