"""Queries that run the batch jobs against recorded tables.

Each query stages its input tables as the files or topics that the job reads, runs the job in a
scratch directory, and returns the job's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from chatterlens.jobs import compaction, dashboard, feed, phrases, reports
from chatterlens.operators.joins import union_all
from chatterlens.operators.posts import REPOSTED_ID, USER_ID, with_post
from chatterlens.operators.volume import parse_count_messages, latest_points
from chatterlens.schemas import POST_FIELDS, select_fields
from chatterlens.sources.archive import register_post_table
from chatterlens.sources.replay import (
    append_to_archive,
    write_scratch_archive,
    write_scratch_stopwords,
    replay_topic,
)
from chatterlens.sources.scratch import scratch_path, scratch_scope
from chatterlens.sources.stopwords import StopWords, read_stopwords
from chatterlens.sources.stores import ParquetStore
from chatterlens.sources.tables import read_table, spread, table_path
from chatterlens.sources.topics import FolderTopic
from chatterlens.streaming.ingest import archive_messages
from chatterlens.streaming.phrases import stream_archive_pair_sums, pair_sum_table
from chatterlens.streaming.runner import StreamRun


def _prepare_archive(
    spark: SparkSession, data_dir: str, keep_order: bool = False
) -> str:
    return write_scratch_archive(
        read_table(spark, data_dir, "archive_lines"), keep_order
    )


def _load_stopwords(spark: SparkSession, data_dir: str) -> StopWords:
    return read_stopwords(
        spark, write_scratch_stopwords(read_table(spark, data_dir, "stopword_lines"))
    )


def _new_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, scratch_path(spark, "store"))


def _new_table_name() -> str:
    return f"archived_posts_{uuid.uuid4().hex}"


def _run_phrase_job(spark: SparkSession, data_dir: str) -> ParquetStore:
    store = _new_store(spark)
    with scratch_scope(spark):
        archive = _prepare_archive(spark, data_dir)
        stopwords = _load_stopwords(spark, data_dir)
        phrases.run_phrase_job(spark, archive, stopwords, store)
    return store


def archive_collocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return statistics for the 25 word pairs with the most consistent distance.

    Only completed archive files are read.
    """
    store = _new_store(spark)
    with scratch_scope(spark):
        texts = phrases.read_texts(spark, _prepare_archive(spark, data_dir))
        phrases.store_collocations(texts, _load_stopwords(spark, data_dir), store)
    return store.read(phrases.STATS_TABLE)


def archive_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived posts containing a top phrase, each tagged with its highest-ranked match."""
    return _run_phrase_job(spark, data_dir).read(phrases.TAGGED_TABLE)


def highlights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ten dashboard highlights with their JSON payloads."""
    store = _run_phrase_job(spark, data_dir)
    phrases.store_highlights(store)
    return phrases.read_highlights(store).drop("position")


def keyword_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish posts that mention the tracked keyword to a topic and read them back."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    feed.publish_tracked_posts(spread(read_table(spark, data_dir, "posts")), topic)
    fields = select_fields(
        POST_FIELDS,
        ["id_str", "user.id_str", "retweeted_status", "timestamp_ms", "text"],
    )
    published = with_post(topic.read(spark), fields).select("msg_key", "post.*")
    return published.selectExpr(
        "string(msg_key) AS msg_key",
        "id_str",
        USER_ID,
        REPOSTED_ID,
        "timestamp_ms",
        "text",
    )


def archive_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over the whole archive directory and query it by name.

    The table remains in the session catalog under a unique name.
    """
    table_name = _new_table_name()
    register_post_table(spark, table_name, _prepare_archive(spark, data_dir))
    return spark.table(table_name).selectExpr(
        "id_str",
        "created_at",
        "text",
        "timestamp_ms",
        "in_reply_to_status_id_str",
        "favorite_count",
        USER_ID,
        "user.screen_name",
        "user.verified",
        "user.followers_count",
        REPOSTED_ID,
        "get(coordinates.coordinates, 0) AS longitude",
        "get(coordinates.coordinates, 1) AS latitude",
    )


def archive_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of posts, authors and reactions by language and time zone.

    Some of the archive files are appended after the table is registered.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    table_name = _new_table_name()
    in_first_batch = xxhash64("file_name") < 0
    archive = write_scratch_archive(lines.filter(in_first_batch))
    register_post_table(spark, table_name, archive)
    append_to_archive(lines.filter(~in_first_batch), archive)
    return reports.audience_by_locale(spark, table_name)


def shared_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post topic into the collector's archive and summarise each job's output."""
    archive = _prepare_archive(spark, data_dir, keep_order=True)
    stopwords = _load_stopwords(spark, data_dir)
    runner = StreamRun(scratch_path(spark, "checkpoints"))
    store = _new_store(spark)
    sums = pair_sum_table(spark, scratch_path(spark, "sums"))
    table_name = _new_table_name()
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        archive_messages(messages, archive, runner.stage("land")).awaitTermination()
        stream_archive_pair_sums(
            spark, archive, stopwords, sums, runner.stage("sums")
        ).awaitTermination()
    register_post_table(spark, table_name, archive)
    phrases.run_phrase_job(spark, archive, stopwords, store)
    compaction.compact_archive(spark, archive, store)

    totals = "stack(2, 'rows', count(*), 'occurrences', nvl(sum(count), 0))"
    outputs = {
        "table": spark.table(table_name).selectExpr("'rows'", "count(*)"),
        "review_stats": store.read(phrases.STATS_TABLE).selectExpr(
            "phrases", "bigint(count)"
        ),
        "review": store.read(phrases.TAGGED_TABLE).groupBy("phrases").count(),
        "pair_stats": sums.read().selectExpr(totals),
        "compacted": store.read(compaction.COMPACT_TABLE).selectExpr(
            "'rows'", "count(*)"
        ),
    }
    labelled = [df.select(lit(output_name), "*") for output_name, df in outputs.items()]
    return union_all([df.toDF("output", "item", "count") for df in labelled])


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a columnar table and return the deduplicated posts."""
    store = _new_store(spark)
    with scratch_scope(spark):
        compaction.compact_archive(
            spark, _prepare_archive(spark, data_dir, keep_order=True), store
        )
    return store.read(compaction.COMPACT_TABLE).selectExpr(
        "id_str",
        "day",
        "user.id_str AS user_id",
        "text",
        "timestamp_ms",
        "favorite_count",
    )


def chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 points received on the count topic for the dashboard's line chart."""
    points = latest_points(
        parse_count_messages(read_table(spark, data_dir, "count_messages"))
    )
    return points.select(
        "position", "msg_offset", "window_end", "minute_of_day", "count"
    )


def topic_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the post topic and return both dashboard panels."""
    work_dir = scratch_path(spark, "dashboard")
    store = _new_store(spark)
    count_topic = FolderTopic(f"{work_dir}/counts")
    dashboard.refresh_dashboard(
        spark,
        FolderTopic(table_path(data_dir, "post_messages")),
        count_topic,
        f"{work_dir}/archive",
        _load_stopwords(spark, data_dir),
        store,
        f"{work_dir}/checkpoints",
    )
    return dashboard.read_panels(spark, count_topic, store)
