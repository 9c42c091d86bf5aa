"""End-to-end pipeline from the post topic to both dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.jobs.phrases import read_highlights, run_phrase_job, store_highlights
from chatterlens.operators.volume import parse_count_messages, latest_points
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.stores import Store
from chatterlens.sources.topics import Topic
from chatterlens.streaming.counts import live_counts, publish_counts
from chatterlens.streaming.ingest import archive_messages
from chatterlens.streaming.runner import SMALL_STATE_SETTINGS, StreamRun


def refresh_dashboard(
    spark: SparkSession,
    post_topic: Topic,
    count_topic: Topic,
    archive_path: str,
    stopwords: StopWords,
    store: Store,
    checkpoint_dir: str,
) -> None:
    """Archive and count the posts received since the last run, and rebuild the highlights.

    The count query does not depend on the archive, so it runs concurrently with the other stages.
    """
    runner = StreamRun(checkpoint_dir)
    messages_df = post_topic.read_stream(spark)
    count_runner = runner.stage("counts").with_settings(SMALL_STATE_SETTINGS)
    count_query = publish_counts(live_counts(messages_df), count_topic, count_runner)
    try:
        archive_messages(
            messages_df, archive_path, runner.stage("archive")
        ).awaitTermination()
        run_phrase_job(spark, archive_path, stopwords, store)
        store_highlights(store)
        count_query.awaitTermination()
    finally:
        count_query.stop()


def read_panels(spark: SparkSession, count_topic: Topic, store: Store) -> DataFrame:
    """Return one row per entry in the ``chart`` and ``highlights`` panels."""
    # Deduplicate, since Kafka may deliver the same window more than once.
    counts_df = (
        parse_count_messages(count_topic.read(spark))
        .select("window_end", "count")
        .distinct()
    )
    chart_df = latest_points(counts_df, by_window=True).selectExpr(
        "'chart' AS panel", "position", "minute_of_day", "count"
    )
    highlights_df = read_highlights(store).selectExpr(
        "'highlights' AS panel", "position", "phrases", "count", "text"
    )
    panels_df = chart_df.unionByName(highlights_df, allowMissingColumns=True)
    return panels_df.select(
        "panel", "position", "minute_of_day", "phrases", "count", "text"
    )
