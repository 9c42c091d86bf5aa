"""Queries that run the streaming jobs on recorded topics.

Each query streams a table of messages through a job, writes to scratch storage, and returns the
job's output. When the table is replayed in batches, the job is stopped after each batch and
restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatterlens.jobs.phrases import RANKS_TABLE
from chatterlens.operators.collocations import find_collocations, with_statistics
from chatterlens.operators.joins import union_with_index
from chatterlens.operators.tagging import PhraseList
from chatterlens.operators.volume import parse_count_messages
from chatterlens.sources.archive import read_archive_lines
from chatterlens.sources.replay import replay_archive, batch_by_half_day, replay_topic
from chatterlens.sources.scratch import scratch_path
from chatterlens.sources.stores import ParquetStore
from chatterlens.sources.tables import (
    read_table_as_stream,
    read_corpus,
    read_stopword_table,
    read_table,
)
from chatterlens.sources.topics import FolderTopic
from chatterlens.streaming import alerts, authors, counts, ingest, phrases
from chatterlens.streaming.chart import LiveChart
from chatterlens.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamRun,
    await_streams,
)
from chatterlens.streaming.stories import StoryTracker

_WINDOW_COLUMNS = ("window_start", "window_end", "count")


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_path(spark, "checkpoint"))


def _new_count_run(spark: SparkSession) -> StreamRun:
    return _new_run(spark).with_settings(SMALL_STATE_SETTINGS)


def _new_stateful_run(spark: SparkSession) -> StreamRun:
    """Create a runner defaulting to one state partition per core, as Spark never coalesces them."""
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    return _new_run(spark).with_settings(
        {conf_key: spark.conf.get(conf_key, str(num_cores))}
    )


def _new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(scratch_path(spark, "topic"))


def _windows_with_json(messages: DataFrame) -> DataFrame:
    return parse_count_messages(messages).selectExpr(
        *_WINDOW_COLUMNS, "string(msg_value) AS value"
    )


def mention_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count published for each closed one-minute window."""
    topic = _new_topic(spark)
    window_counts = counts.live_counts(read_table_as_stream(spark, data_dir))
    counts.publish_counts(
        window_counts, topic, _new_count_run(spark)
    ).awaitTermination()
    return _windows_with_json(topic.read(spark))


def mention_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts published when the job is restarted after each half-day batch."""
    topic = _new_topic(spark)
    runner = _new_count_run(spark)
    for messages in replay_topic(
        read_table(spark, data_dir, "post_messages"), batch_by_half_day()
    ):
        counts.publish_counts(
            counts.live_counts(messages), topic, runner
        ).awaitTermination()
    return parse_count_messages(topic.read(spark)).select(*_WINDOW_COLUMNS)


def mention_count_five_minute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the counts of closed five-minute windows to JSON files and read them back."""
    path = scratch_path(spark, "counts")
    window_counts = counts.live_counts(
        read_table_as_stream(spark, data_dir), 5, "10 minutes"
    )
    counts.write_count_files(
        window_counts, path, _new_count_run(spark)
    ).awaitTermination()
    return counts.read_count_files(spark, path)


def mention_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running five-minute counts updated by each half-day batch."""
    runner, batch_outputs = _new_count_run(spark), []
    for messages in replay_topic(
        read_table(spark, data_dir, "post_messages"), batch_by_half_day()
    ):
        topic = _new_topic(spark)
        window_counts = counts.live_counts(messages, 5, "10 minutes")
        counts.publish_counts(window_counts, topic, runner, "update").awaitTermination()
        batch_outputs.append(topic.read(spark))
    published = union_with_index(batch_outputs, "delivery", start=1)
    return parse_count_messages(published).select("delivery", *_WINDOW_COLUMNS)


def mention_count_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last complete-mode output of per-minute counts, including late posts."""
    topic = _new_topic(spark)
    window_counts = counts.live_counts(read_table_as_stream(spark, data_dir))
    counts.publish_counts(
        window_counts, topic, _new_count_run(spark), "complete"
    ).awaitTermination()
    return _windows_with_json(topic.read_last_publication(spark))


def stream_unique_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per closed one-minute window, deduplicating redelivered messages."""
    topic = _new_topic(spark)
    window_counts = counts.live_unique_counts(read_table_as_stream(spark, data_dir))
    runner = _new_stateful_run(spark).with_settings(LARGE_STATE_SETTINGS)
    counts.publish_counts(window_counts, topic, runner).awaitTermination()
    return parse_count_messages(topic.read(spark)).select(*_WINDOW_COLUMNS)


def stream_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the count topic into a stored series and return the latest count for each window."""
    series = counts.count_series(spark, scratch_path(spark, "series"))
    runner = _new_run(spark)
    for messages in replay_topic(read_table(spark, data_dir, "count_messages")):
        counts.consume_counts(messages, series, runner).awaitTermination()
    return series.read().select(*_WINDOW_COLUMNS, "msg_offset")


def stream_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the dashboard's line chart after each message on the count topic."""
    chart = LiveChart(spark, scratch_path(spark, "chart"))
    runner = _new_run(spark)
    for messages in replay_topic(read_table(spark, data_dir, "count_messages")):
        chart.follow(messages, runner).awaitTermination()
    return chart.read_frames()


def keyed_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published post ids, keyed by author id."""
    topic = _new_topic(spark)
    ingest.rekey_by_author(
        read_table_as_stream(spark, data_dir), topic, _new_run(spark)
    ).awaitTermination()
    return topic.read(spark).selectExpr("string(msg_key)", "string(msg_value)")


def archive_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHA-256 hash, byte length and occurrence count of each archived line."""
    archive_path = scratch_path(spark, "archive")
    runner = _new_run(spark)
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        ingest.archive_messages(messages, archive_path, runner).awaitTermination()
    line_hashes = read_archive_lines(spark, archive_path).selectExpr(
        "sha2(line, 256) AS line_sha256", "bigint(octet_length(line)) AS n_bytes"
    )
    return line_hashes.groupBy("line_sha256", "n_bytes").agg(expr("count(*) AS copies"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status, read from the valid and quarantine outputs."""
    path = scratch_path(spark, "validated")
    messages = read_table_as_stream(spark, data_dir)
    ingest.validate_messages(messages, path, _new_run(spark)).awaitTermination()
    valid = ingest.read_valid_posts(spark, path)
    quarantined = ingest.read_quarantine(spark, path)
    valid_statuses = valid.selectExpr("msg_offset", "'ok' AS status", "id_str")
    return valid_statuses.unionByName(quarantined.drop("msg_value"))


def post_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post table after merging in the topic's new posts, redeliveries and deletions."""
    table = ingest.PostTable(spark, scratch_path(spark, "posts"))
    runner = _new_run(spark)
    table.seed(read_table(spark, data_dir, "posts"))
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        table.merge(messages, runner).awaitTermination()
    return table.read().select(
        "id_str", "text", "timestamp_ms", "favorite_count", "msg_offset"
    )


def incremental_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pair statistics after replaying the archive's files in three batches."""
    pair_sums = phrases.pair_sum_table(spark, scratch_path(spark, "sums"))
    runner = _new_run(spark)
    stopwords = read_stopword_table(spark, data_dir)
    for archive_path in replay_archive(
        read_table(spark, data_dir, "archive_lines"), groups=3
    ):
        phrases.stream_archive_pair_sums(
            spark, archive_path, stopwords, pair_sums, runner
        ).awaitTermination()
    return with_statistics(pair_sums.read()).select(
        "phrases", "count", "mean", "sd", "n_files"
    )


def stream_top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored top 25 collocations across all processed messages."""
    store = ParquetStore(spark, scratch_path(spark, "store"))
    runner = _new_stateful_run(spark)
    collocations = phrases.LiveCollocations(spark, scratch_path(spark, "sums"), store)
    stopwords = read_stopword_table(spark, data_dir)
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        collocations.follow(messages, stopwords, runner).awaitTermination()
    return store.read(RANKS_TABLE)


def stream_tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag streamed posts with the top phrases from the post table."""
    path = scratch_path(spark, "tagged")
    runner = _new_run(spark)
    top_phrases = PhraseList(find_collocations(*read_corpus(spark, data_dir)))
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        phrases.tag_live_posts(messages, top_phrases, path, runner).awaitTermination()
    return phrases.read_live_tags(spark, path)


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored leaderboard of the five most used hashtags per hour."""
    leaderboard = phrases.HashtagLeaderboard(spark, scratch_path(spark, "board"))
    runner = _new_run(spark)
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        leaderboard.follow(messages, runner).awaitTermination()
    return leaderboard.read()


def stream_rule_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per keyword rule in five-minute windows that slide by one minute."""
    path = scratch_path(spark, "counts")
    rules = read_table(spark, data_dir, "track_rules")
    window_counts = alerts.rule_counts(read_table_as_stream(spark, data_dir), rules)
    _new_stateful_run(spark).to_files(window_counts, path).awaitTermination()
    return spark.read.schema(alerts.RULE_COUNT_SCHEMA).parquet(path)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume spike alerts, limited to one per rule every 30 minutes."""
    path = scratch_path(spark, "alerts")
    rules = read_table(spark, data_dir, "track_rules")
    messages = read_table_as_stream(spark, data_dir)
    await_streams(alerts.write_alerts(messages, rules, path, _new_stateful_run(spark)))
    return alerts.read_alerts(spark, path)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed session windows for each author."""
    path = scratch_path(spark, "sessions")
    messages = read_table_as_stream(spark, data_dir)
    authors.write_sessions(messages, path, _new_stateful_run(spark)).awaitTermination()
    return authors.read_sessions(spark, path)


def stream_first_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts addressed to an account, with its first reply within an hour, if any."""
    requests = authors.RequestTable(spark, scratch_path(spark, "requests"))
    requests.follow(
        read_table_as_stream(spark, data_dir), _new_run(spark)
    ).awaitTermination()
    return requests.read()


def stream_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert author profiles and return the latest profile for each author."""
    table = authors.AuthorTable(spark, scratch_path(spark, "authors"))
    runner = _new_run(spark)
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        table.follow(messages, runner).awaitTermination()
    return table.read()


def story_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the topic's stories as they start, grow, split, merge and end; return their posts."""
    tracker = StoryTracker(spark, scratch_path(spark, "stories"))
    runner = _new_run(spark)
    stopwords = read_stopword_table(spark, data_dir)
    for messages in replay_topic(read_table(spark, data_dir, "post_messages")):
        tracker.follow(messages, stopwords, runner).awaitTermination()
    return tracker.read_posts()
