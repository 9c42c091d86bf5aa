"""Streaming views of author sessions, latest profiles and unanswered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import session_window
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.clock import HOUR_MS
from chatterlens.functions.columns import exprs
from chatterlens.operators.joins import lookup
from chatterlens.operators.posts import (
    REPOSTED_ID,
    USER_ID,
    message_posts,
    with_valid_millis,
)
from chatterlens.sources.upserts import PeriodPartitionedTable, UpsertTable
from chatterlens.streaming.runner import LARGE_STATE_SETTINGS, StreamRun

# Merge sessions within each partition first to reduce shuffle volume for high-volume authors.
_SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    **LARGE_STATE_SETTINGS,
}
_SESSION_SCHEMA = "user_id string, first_time timestamp, last_time timestamp, n_messages bigint, n_reposts bigint"
_EVENT_SCHEMA = "id_str string, addressee_id string, is_answer boolean, millis bigint"
_PROFILE_FIELDS = (
    "user.screen_name",
    "user.location",
    "user.followers_count",
    "user.verified",
)


def write_sessions(
    messages: DataFrame,
    path: str,
    runner: StreamRun,
    gap_duration: str = "30 minutes",
    watermark_delay: str = "10 minutes",
) -> StreamingQuery:
    """Append each author's sessions to a table as they close.

    A session ends when its author is inactive for longer than ``gap_duration``.
    """
    sessions = (
        with_valid_millis(
            message_posts(
                messages, "user.id_str", "retweeted_status.id_str", "timestamp_ms"
            )
        )
        .selectExpr(USER_ID, REPOSTED_ID, "timestamp_millis(millis) AS time")
        .filter("user_id IS NOT NULL")
        .withWatermark("time", watermark_delay)
        .groupBy("user_id", session_window("time", gap_duration))
        .agg(
            *exprs(
                "min(time) AS first_time",
                "max(time) AS last_time",
                "count(*) AS n_messages",
                "count(reposted_id) AS n_reposts",
            )
        )
    )
    return runner.with_settings(_SESSION_SETTINGS).to_files(
        sessions.drop("session_window"), path
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the sessions written by ``write_sessions``."""
    return spark.read.schema(_SESSION_SCHEMA).parquet(path)


class AuthorTable:
    """A table of each author's latest profile (by event time) and message count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_exprs = (
            "max(newest) AS newest",
            "min(first) AS first",
            "sum(n_messages) AS n_messages",
        )
        self._authors = UpsertTable(spark, path, ["user_id"], merge_exprs)

    def follow(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start a streaming query that upserts authors from the post topic."""
        posts = with_valid_millis(
            message_posts(messages, "timestamp_ms", "user.id_str", *_PROFILE_FIELDS)
        )
        profile_expr = f"struct({', '.join(_PROFILE_FIELDS)}) AS profile"
        updates_df = posts.selectExpr(
            USER_ID,
            f"struct(millis, msg_offset, {profile_expr}) AS newest",
            "millis AS first",
            "1L AS n_messages",
        )
        return runner.for_each_batch(
            updates_df.filter("user_id IS NOT NULL"), self._authors.add
        )

    def read(self) -> DataFrame:
        """Return one row per author."""
        return self._authors.read().selectExpr(
            "user_id",
            "newest.profile.*",
            "timestamp_millis(first) AS first_seen",
            "timestamp_millis(newest.millis) AS last_seen",
            "n_messages",
        )


def match_first_responses(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Return each request with the time of its first response within ``timeout_ms``, if any.

    ``events`` must be deduplicated. Events are sorted within time buckets of ``timeout_ms``, and
    each response is also copied into the preceding bucket. This avoids a many-to-many join of
    requests and responses that share a key.
    """
    bucket_expr = f"millis div {timeout_ms}"
    explode_expr = (
        f"explode(sequence({bucket_expr} - int(is_answer), {bucket_expr})) AS block"
    )
    next_response_expr = """min(IF(is_answer, millis, NULL))
        OVER (PARTITION BY id_str, addressee_id, block ORDER BY millis DESC) AS next"""
    return (
        events.selectExpr("*", explode_expr)
        .selectExpr("*", next_response_expr)
        .filter("NOT is_answer")
        .selectExpr(
            "id_str",
            "addressee_id",
            "timestamp_millis(millis) AS posted_at",
            f"timestamp_millis(IF(next - millis <= {timeout_ms}, next, NULL)) AS answered_at",
        )
    )


class RequestTable:
    """A table of posts addressed to an account, with the time of that account's first response.

    Requests must be visible immediately, responses may arrive before their requests, and late data
    is never dropped. Matching therefore uses a persisted event log instead of a watermarked
    stream-stream join.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout_ms: int = HOUR_MS
    ) -> None:
        self._patience_ms = timeout_ms
        period_expr = f"millis div {timeout_ms}"
        self._events = PeriodPartitionedTable(
            spark, f"{path}/events", _EVENT_SCHEMA, period_expr
        )
        self._requests = UpsertTable(
            spark,
            f"{path}/requests",
            keys=["id_str", "addressee_id", "posted_at"],
            merge=["min(answered_at) AS answered_at"],
        )

    def _add_batch(self, events: DataFrame, batch_id: int) -> None:
        self._events.add(events.distinct(), batch_id)
        new_events = self._events.last_changes()
        candidate_events = self._events.around(new_events, margin=1)
        affected_events = lookup(
            candidate_events, new_events.select("id_str").distinct(), "id_str"
        ).distinct()
        self._requests.add(
            match_first_responses(affected_events, self._patience_ms), batch_id
        )

    def follow(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start a streaming query that upserts requests from the post topic."""
        reply_fields = ("in_reply_to_user_id_str", "in_reply_to_status_id_str")
        posts = with_valid_millis(
            message_posts(
                messages, "id_str", "user.id_str", "timestamp_ms", *reply_fields
            )
        )
        events_expr = """stack(2,
            id_str, in_reply_to_user_id_str, false,
            in_reply_to_status_id_str, user.id_str, true
        ) AS (id_str, addressee_id, is_answer)"""
        return runner.for_each_batch(
            posts.selectExpr(events_expr, "millis").dropna(), self._add_batch
        )

    def read(self) -> DataFrame:
        """Return ``id_str``, ``addressee_id``, ``posted_at`` and the nullable ``answered_at``."""
        return self._requests.read()
