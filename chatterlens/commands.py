"""Analyse short social posts with Spark batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.payloads import JSON_TIME_OPTIONS
from chatterlens.jobs.compaction import compact_archive
from chatterlens.jobs.dashboard import read_panels, refresh_dashboard
from chatterlens.jobs.feed import publish_tracked_posts
from chatterlens.jobs.phrases import (
    read_highlights,
    run_phrase_job,
    store_highlights,
    read_stored_phrases,
)
from chatterlens.operators.collocations import TOP_PHRASES
from chatterlens.operators.tagging import SHOWN_HIGHLIGHTS
from chatterlens.operators.volume import (
    CHART_POINTS,
    parse_count_messages,
    latest_points,
)
from chatterlens.plans.catalog import all_queries
from chatterlens.schemas import TABLE_SCHEMAS
from chatterlens.sources.archive import register_post_table, warn_if_no_finalized_files
from chatterlens.sources.stopwords import TRACKED_KEYWORD, StopWords
from chatterlens.sources.stores import ParquetStore, Store
from chatterlens.sources.tables import read_table_from_path
from chatterlens.sources.topics import Topic
from chatterlens.sources.versions import VersionedFolder
from chatterlens.streaming import alerts, authors, counts, ingest, phrases
from chatterlens.streaming.chart import LiveChart
from chatterlens.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamRun,
)
from chatterlens.streaming.stories import StoryTracker

Streams = list[StreamingQuery]


def _print_panel(panel_df: DataFrame, *order: str) -> None:
    """Collect a small dashboard panel to the driver and print it as a JSON array."""
    json_df = panel_df.orderBy(*order).select(to_json(struct("*"), JSON_TIME_OPTIONS))
    print(f"[{','.join(row[0] for row in json_df.collect())}]")


def feed(
    spark: SparkSession, posts: str, to: Topic, track: str = TRACKED_KEYWORD
) -> None:
    """Publish posts from a Parquet table that mention the tracked terms."""
    publish_tracked_posts(read_table_from_path(spark, posts, "posts"), to, track)


def live_feed(
    spark: SparkSession,
    posts: str,
    to: Topic,
    run: StreamRun,
    track: str = TRACKED_KEYWORD,
) -> Streams:
    """Stream posts from a Parquet directory and publish those that mention the tracked terms."""
    posts_df = spark.readStream.schema(TABLE_SCHEMAS["posts"]).parquet(posts)
    return [ingest.publish_matching_posts(posts_df, to, run, track)]


def land(spark: SparkSession, topic: Topic, archive: str, run: StreamRun) -> Streams:
    """Archive messages from the post topic as JSON Lines files."""
    return [ingest.archive_messages(topic.read_stream(spark), archive, run)]


def register_table(
    spark: SparkSession, archive: str, name: str = "archived_posts"
) -> None:
    """Register the archive as a typed external table in the session catalog.

    The table persists after the command if the catalog is persistent, such as a Hive metastore.
    """
    register_post_table(spark, name, archive)


def sql(
    spark: SparkSession,
    archive: str,
    query: str,
    name: str = "archived_posts",
    output: str = "",
) -> None:
    """Run a SQL query on the archive table and print the result as JSON or write it to Parquet."""
    register_post_table(spark, name, archive)
    result_df = spark.sql(query)
    if output:
        result_df.write.parquet(output)
    else:
        for row in result_df.select(
            to_json(struct("*"), JSON_TIME_OPTIONS)
        ).toLocalIterator():
            print(row[0])


def collocations(
    spark: SparkSession,
    archive: str,
    stopwords: StopWords,
    store: Store,
    top: int = TOP_PHRASES,
    all_files: bool = False,
) -> None:
    """Store the archive's top phrases and the posts tagged with them.

    --all-files also reads files whose names mark them as in progress.
    """
    if not all_files:
        warn_if_no_finalized_files(spark, archive)
    run_phrase_job(spark, archive, stopwords, store, top, finished_only=not all_files)


def highlights(store: Store, shown: int = SHOWN_HIGHLIGHTS) -> None:
    """Store the highlights of the last collocations run and print the top entries as JSON."""
    store_highlights(store)
    _print_panel(read_highlights(store, shown).drop("payload"), "position")


def count(
    spark: SparkSession,
    topic: Topic,
    to: Topic,
    run: StreamRun,
    minutes: int = 1,
    tolerance: str = "1 minute",
    mode: str = "append",
    unique: bool = False,
) -> Streams:
    """Publish the number of posts per window to the count topic.

    --mode is the output mode: append, update or complete. --unique deduplicates redelivered posts.
    """
    count_posts = counts.live_unique_counts if unique else counts.live_counts
    counts_df = count_posts(topic.read_stream(spark), minutes, tolerance)
    state_settings = LARGE_STATE_SETTINGS if unique else SMALL_STATE_SETTINGS
    return [
        counts.publish_counts(counts_df, to, run.with_settings(state_settings), mode)
    ]


def count_to_files(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    minutes: int = 5,
    tolerance: str = "10 minutes",
) -> Streams:
    """Append the number of posts in each closed window to JSON files."""
    counts_df = counts.live_counts(topic.read_stream(spark), minutes, tolerance)
    return [
        counts.write_count_files(
            counts_df, output, run.with_settings(SMALL_STATE_SETTINGS)
        )
    ]


def count_to_console(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    minutes: int = 5,
    tolerance: str = "10 minutes",
) -> Streams:
    """Print the running post count per window as it updates."""
    counts_df = counts.live_counts(topic.read_stream(spark), minutes, tolerance)
    return [counts.print_counts(counts_df, run.with_settings(SMALL_STATE_SETTINGS))]


def chart(
    spark: SparkSession,
    topic: Topic,
    points: int = CHART_POINTS,
    by_window: bool = False,
) -> None:
    """Print the most recently received points from the count topic as JSON.

    --by-window selects the latest windows instead, since a backlog may be published out of order.
    """
    latest_df = latest_points(
        parse_count_messages(topic.read(spark)), by_window, points
    )
    _print_panel(
        latest_df.select("position", "window_end", "minute_of_day", "count"), "position"
    )


def live_chart(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    points: int = CHART_POINTS,
) -> Streams:
    """Update the stored chart with each message from the count topic."""
    return [LiveChart(spark, output, points).follow(topic.read_stream(spark), run)]


def dashboard(
    spark: SparkSession,
    topic: Topic,
    count_topic: Topic,
    archive: str,
    stopwords: StopWords,
    store: Store,
    checkpoint: str,
) -> None:
    """Run the full pipeline on new posts and print both dashboard panels as JSON."""
    refresh_dashboard(spark, topic, count_topic, archive, stopwords, store, checkpoint)
    _print_panel(read_panels(spark, count_topic, store), "panel", "position")


def rekey_by_author(
    spark: SparkSession, topic: Topic, to: Topic, run: StreamRun
) -> Streams:
    """Publish each post ID, keyed by author ID."""
    return [ingest.rekey_by_author(topic.read_stream(spark), to, run)]


def validate(spark: SparkSession, topic: Topic, output: str, run: StreamRun) -> Streams:
    """Parse the post topic into typed posts and quarantine invalid messages."""
    return [ingest.validate_messages(topic.read_stream(spark), output, run)]


def compact(
    spark: SparkSession, archive: str, output: str, all_files: bool = False
) -> None:
    """Compact the archive into a deduplicated Parquet table partitioned by day."""
    if not all_files:
        warn_if_no_finalized_files(spark, archive)
    compact_archive(
        spark, archive, ParquetStore(spark, output), finished_only=not all_files
    )


def merge_posts(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun, seed: str = ""
) -> Streams:
    """Maintain a table of current posts, optionally seeded from the Parquet posts in --seed."""
    table = ingest.PostTable(spark, output)
    if seed:
        table.seed(read_table_from_path(spark, seed, "posts"))
    return [table.merge(topic.read_stream(spark), run)]


def count_series(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> Streams:
    """Maintain a table of the current count for each window on the count topic."""
    series = counts.count_series(spark, output)
    return [counts.consume_counts(topic.read_stream(spark), series, run)]


def pair_sums(
    spark: SparkSession, archive: str, stopwords: StopWords, output: str, run: StreamRun
) -> Streams:
    """Incrementally update the stored word pair statistics from new archive files."""
    warn_if_no_finalized_files(spark, archive)
    sums = phrases.pair_sum_table(spark, output)
    return [phrases.stream_archive_pair_sums(spark, archive, stopwords, sums, run)]


def live_collocations(
    spark: SparkSession,
    topic: Topic,
    stopwords: StopWords,
    sums: str,
    store: Store,
    run: StreamRun,
    top: int = TOP_PHRASES,
) -> Streams:
    """Incrementally update the stored phrase ranking from the post topic."""
    ranking = phrases.LiveCollocations(spark, sums, store, top)
    return [ranking.follow(topic.read_stream(spark), stopwords, run)]


def live_tags(
    spark: SparkSession, topic: Topic, store: Store, output: str, run: StreamRun
) -> Streams:
    """Tag streaming posts with the stored phrases."""
    return [
        phrases.tag_live_posts(
            topic.read_stream(spark), read_stored_phrases(store), output, run
        )
    ]


def hashtag_board(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> Streams:
    """Maintain an hourly leaderboard of the most used hashtags."""
    return [
        phrases.HashtagLeaderboard(spark, output).follow(topic.read_stream(spark), run)
    ]


def rule_counts(
    spark: SparkSession, topic: Topic, rules: str, output: str, run: StreamRun
) -> Streams:
    """Append five-minute sliding window counts for each keyword rule in a Parquet table."""
    rules_df = read_table_from_path(spark, rules, "track_rules")
    return [
        run.to_files(alerts.rule_counts(topic.read_stream(spark), rules_df), output)
    ]


def spike_alerts(
    spark: SparkSession, topic: Topic, rules: str, output: str, run: StreamRun
) -> Streams:
    """Append an alert whenever the post volume for a keyword rule spikes."""
    rules_df = read_table_from_path(spark, rules, "track_rules")
    return alerts.write_alerts(topic.read_stream(spark), rules_df, output, run)


def sessions(spark: SparkSession, topic: Topic, output: str, run: StreamRun) -> Streams:
    """Sessionize posts by author and append each session when it closes."""
    return [authors.write_sessions(topic.read_stream(spark), output, run)]


def profiles(spark: SparkSession, topic: Topic, output: str, run: StreamRun) -> Streams:
    """Maintain a table of each author's latest profile."""
    return [authors.AuthorTable(spark, output).follow(topic.read_stream(spark), run)]


def requests(spark: SparkSession, topic: Topic, output: str, run: StreamRun) -> Streams:
    """Maintain a table of posts addressed to an account and their first responses."""
    return [authors.RequestTable(spark, output).follow(topic.read_stream(spark), run)]


def stories(
    spark: SparkSession, topic: Topic, stopwords: StopWords, output: str, run: StreamRun
) -> Streams:
    """Track stories as they emerge, grow, split, merge and fade."""
    return [
        StoryTracker(spark, output).follow(topic.read_stream(spark), stopwords, run)
    ]


def replaced_versions(spark: SparkSession, table: str) -> None:
    """Print the paths of superseded table versions that can be deleted."""
    for version in VersionedFolder(spark, table).replaced():
        print(version.path)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a predefined query on a data directory and preview the result or write it to Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(TOP_PHRASES, truncate=80)
