"""Streaming ingestion of posts into topics, the archive and the typed post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatterlens.operators.arrival import POSITION_COLUMNS, newest, with_partition
from chatterlens.operators.feed_health import classify_messages
from chatterlens.operators.posts import (
    POSTED_AND_DELETED_IDS,
    as_messages,
    ids_by_author,
    with_post,
)
from chatterlens.operators.rules import filter_by_track
from chatterlens.schemas import DELETION_FIELDS, POST_FIELDS, struct_type
from chatterlens.sources import files
from chatterlens.sources.archive import write_finalized_file
from chatterlens.sources.stopwords import TRACKED_KEYWORD
from chatterlens.sources.topics import Topic
from chatterlens.sources.upserts import UpsertTable
from chatterlens.streaming.runner import StreamRun, get_stream_id

_VALIDATED_SCHEMA = (
    f"msg_offset bigint, status string, id_str string, post {struct_type(POST_FIELDS)}, "
    "msg_value binary, output string"
)


def publish_matching_posts(
    posts: DataFrame, topic: Topic, runner: StreamRun, track: str = TRACKED_KEYWORD
) -> StreamingQuery:
    """Publish the full JSON of each post that matches ``track``."""
    return runner.to_topic(as_messages(filter_by_track(posts, track)), topic)


def rekey_by_author(
    messages: DataFrame, topic: Topic, runner: StreamRun
) -> StreamingQuery:
    """Publish each post's id, keyed by author id."""
    return runner.to_topic(ids_by_author(messages), topic)


def archive_messages(
    messages: DataFrame, archive_path: str, runner: StreamRun
) -> StreamingQuery:
    """Append each non-empty message to the archive as one line; line breaks become spaces.

    Each batch is written to one finalized file named after the query id and batch id, which gives
    exactly-once output. Other files in the directory, such as a collector's, are left untouched.
    """
    files.make_folder(messages.sparkSession, archive_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_finalized_file(
            batch_df, archive_path, f"landed-{get_stream_id(batch_df)}", batch_id
        )

    line_expr = r"replace(replace(string(msg_value), '\r', ' '), '\n', ' ') AS line"
    return runner.for_each_batch(
        messages.filter("length(msg_value) > 0").selectExpr(line_expr), write_batch
    )


def validate_messages(
    messages: DataFrame, path: str, runner: StreamRun
) -> StreamingQuery:
    """Write valid messages as typed posts and quarantine the rest with their raw value and reason.

    The two outputs are partitions of one directory and are committed atomically, so a message is
    in exactly one of them whenever the job stops.
    """
    routed = classify_messages(messages).selectExpr(
        "msg_offset",
        "status",
        "post.id_str",
        "IF(status = 'ok', post, NULL) AS post",
        "IF(status = 'ok', NULL, msg_value) AS msg_value",
        "IF(status = 'ok', 'posts', 'quarantine') AS output",
    )
    return runner.to_files(routed, path, partition_by=["output"])


def read_valid_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``msg_offset`` and the typed post of each message that passed ``validate_messages``."""
    validated = spark.read.schema(_VALIDATED_SCHEMA).parquet(path)
    return validated.filter("output = 'posts'").select("msg_offset", "post.*")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages quarantined by ``validate_messages``, with ``status`` and raw value."""
    validated = spark.read.schema(_VALIDATED_SCHEMA).parquet(path)
    return validated.filter("output = 'quarantine'").drop("post", "output")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    tiebreakers = ("favorite_count", "timestamp_ms", "text")
    return newest(versions, ["id_str"], outranking=["deleted"], ties=tiebreakers)


class PostTable:
    """A persisted table with the current version of every post.

    The latest message for a post replaces the entire row. A deletion notice is kept as a tombstone
    that takes precedence over every version, so a post stays deleted even if it arrives later.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = UpsertTable(spark, path, ["id_str"], _get_latest_versions)

    def seed(self, posts: DataFrame) -> None:
        """Load the initial posts into a new table. Does nothing if the table already exists.

        Duplicate ids resolve to the greatest row by favourite count, then timestamp, then text.
        """
        if self._versions.last_batch() is None:
            versions = posts.filter("id_str IS NOT NULL").selectExpr(
                *POST_FIELDS,
                "0 AS msg_partition",
                "bigint(NULL) AS msg_offset",
                "timestamp(NULL) AS msg_time",
                "false AS deleted",
            )
            self._versions.add(versions, 0)

    def merge(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Upsert posts and deletion notices from the post topic."""
        parsed = with_post(with_partition(messages), {**POST_FIELDS, **DELETION_FIELDS})
        value_columns = (f"post.{name}" for name in POST_FIELDS if name != "id_str")
        versions = parsed.selectExpr(
            POSTED_AND_DELETED_IDS, *value_columns, *POSITION_COLUMNS
        )
        # Batch 0 of the table is reserved for the seed data.
        return runner.for_each_batch(
            versions.filter("id_str IS NOT NULL"),
            lambda batch_df, batch_id: self._versions.add(batch_df, batch_id + 1),
        )

    def read(self) -> DataFrame:
        """Return the posts that are not deleted, with their source ``msg_offset``, if any."""
        return (
            self._versions.read()
            .filter("NOT deleted")
            .select(*POST_FIELDS, "msg_offset")
        )
