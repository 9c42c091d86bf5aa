"""Streaming tests for late data, restarts and crash recovery. All messages are synthetic."""

from __future__ import annotations

import json
import time

import pytest

from chatterlens.functions.clock import DASHBOARD_OFFSET_MS, HOUR_MS, MINUTE_MS
from chatterlens.jobs.phrases import RANKS_TABLE
from chatterlens.operators.collocations import find_collocations
from chatterlens.operators.posts import message_posts
from chatterlens.operators.tagging import PhraseList
from chatterlens.operators.tokens import tokenize
from chatterlens.operators.volume import parse_count_messages, latest_points
from chatterlens.plans import stream_jobs_sql
from chatterlens.sources.archive import read_archive_lines
from chatterlens.sources.replay import replay_topic
from chatterlens.sources.stores import ParquetStore
from chatterlens.sources.tables import read_stopword_table, read_table
from chatterlens.sources.topics import FolderTopic, KafkaTopic
from chatterlens.sources.upserts import PeriodPartitionedTable, UpsertTable
from chatterlens.streaming import alerts, authors, chart, counts, ingest, phrases
from chatterlens.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamRun,
    await_streams,
)
from tests.odd_tables import START_MS
from tests.support import (
    assert_matches_sql,
    publish_messages,
    delete_last_commit,
    collect_sorted,
    stopwords,
    table,
)


def post(seconds: float, **fields: object) -> dict:
    return {"timestamp_ms": str(START_MS + int(seconds * 1000)), **fields}


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(str(tmp_path / "posts")).create(spark)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), settings=SMALL_STATE_SETTINGS)


def get_published_counts_by_minute(messages) -> dict[int, int]:
    windows = collect_sorted(
        parse_count_messages(messages).select("window_start", "count")
    )
    by_minute = {
        (start - START_MS - DASHBOARD_OFFSET_MS) // MINUTE_MS: n for start, n in windows
    }
    assert len(by_minute) == len(windows)
    return by_minute


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", [{}, {0: 2}, {}, {}, {1: 2, 2: 2}, {}]),
        ("update", [{0: 2, 1: 1}, {2: 1}, {2: 2}, {1: 2}, {5: 1}, {}]),
        (
            "complete",
            [
                {0: 2, 1: 1},
                {0: 2, 1: 1, 2: 1},
                {0: 2, 1: 1, 2: 2},
                {0: 3, 1: 2, 2: 2},
                {0: 3, 1: 2, 2: 2, 5: 1},
                {},
            ],
        ),
    ],
)
def test_late_posts_in_each_output_mode(spark, topic, run, tmp_path, mode, expected):
    batches = [
        [post(5), post(59.999), post(60), "torn {", None, {"timestamp_ms": "x"}],
        [post(150)],
        [post(155)],
        [post(30), post(70)],
        [post(300)],
        [],
    ]
    emitted = []
    for batch_index, values in enumerate(batches):
        publish_messages(spark, topic, *values)
        output = FolderTopic(str(tmp_path / f"counts{batch_index}"))
        windows = counts.live_counts(topic.read_stream(spark))
        counts.publish_counts(windows, output, run, mode).awaitTermination()
        emitted.append(get_published_counts_by_minute(output.read(spark)))
    assert emitted == expected


def test_crash_after_publish_does_not_duplicate_windows(spark, topic, run, tmp_path):
    output = FolderTopic(str(tmp_path / "counts"))
    for values in ([post(5), post(130)], [post(135), post(300)]):
        publish_messages(spark, topic, *values)
        windows = counts.live_counts(topic.read_stream(spark))
        counts.publish_counts(windows, output, run).awaitTermination()
        delete_last_commit(run)
    assert get_published_counts_by_minute(output.read(spark)) == {0: 1, 2: 2}


def test_redelivered_posts_are_deduplicated_across_restart(spark, topic, run, tmp_path):
    output = FolderTopic(str(tmp_path / "counts"))
    first_batch = [post(1, id_str="a"), post(1.5, id_str="a"), post(110, id_str="b")]
    second_batch = [
        post(1, id_str="a"),
        post(2, id_str="c"),
        post(3),
        post(120, id_str="d"),
    ]
    for values in (first_batch, second_batch):
        publish_messages(spark, topic, *values)
        windows = counts.live_unique_counts(topic.read_stream(spark))
        counts.publish_counts(
            windows, output, run.with_settings(LARGE_STATE_SETTINGS)
        ).awaitTermination()
    assert get_published_counts_by_minute(output.read(spark)) == {0: 2}


def test_count_files_contain_plain_json_objects(spark, topic, run, tmp_path):
    publish_messages(spark, topic, post(0), post(299), post(900))
    windows = counts.live_counts(topic.read_stream(spark), 5, "10 minutes")
    counts.write_count_files(windows, str(tmp_path / "files"), run).awaitTermination()
    output_json = "".join(
        path.read_text() for path in (tmp_path / "files").glob("*.json")
    )
    expected = {
        "start": "2024-03-08T17:00:00.000Z",
        "end": "2024-03-08T17:05:00.000Z",
        "count": 2,
    }
    assert json.loads(output_json) == expected


def test_stream_with_trigger_interval_stays_active(spark, topic, tmp_path):
    output = FolderTopic(str(tmp_path / "ids"))
    runner = StreamRun(str(tmp_path / "checkpoint"), every="200 milliseconds")
    query = ingest.rekey_by_author(topic.read_stream(spark), output, runner)
    try:
        for post_number in (1, 2):
            publish_messages(spark, topic, {"id": post_number, "user": {"id_str": "u"}})
            deadline = time.monotonic() + 60
            while (
                output.read(spark).count() < post_number and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(output.read(spark).select("msg_key", "msg_value")) == [
        (b"u", b"1"),
        (b"u", b"2"),
    ]


def test_one_failing_stream_stops_the_others(spark, topic, tmp_path):
    def fail_batch(batch, batch_id):
        raise RuntimeError("on purpose")

    publish_messages(spark, topic, post(0))
    runner = StreamRun(str(tmp_path / "runs"), every="1 second")
    messages = topic.read_stream(spark)
    healthy_query = runner.stage("healthy").to_files(messages, str(tmp_path / "copy"))
    with pytest.raises(Exception, match="on purpose"):
        await_streams(
            [
                healthy_query,
                runner.stage("failing").for_each_batch(messages, fail_batch),
            ]
        )
    assert not healthy_query.isActive


def test_stored_tables_recover_from_crash_after_every_batch(
    spark, odd_dir, run, tmp_path
):
    profiles = authors.AuthorTable(spark, str(tmp_path / "profiles"))
    requests = authors.RequestTable(spark, str(tmp_path / "requests"))
    leaderboard = phrases.HashtagLeaderboard(spark, str(tmp_path / "board"))
    posts = ingest.PostTable(spark, str(tmp_path / "posts"))
    store = ParquetStore(spark, str(tmp_path / "store"))
    stop_words = read_stopword_table(spark, odd_dir)
    top_phrases = PhraseList(
        find_collocations(read_table(spark, odd_dir, "posts"), stop_words)
    )

    def rank_phrases(stream, runner):
        ranking = phrases.LiveCollocations(
            spark, str(tmp_path / "sums"), store, spare=3
        )
        return ranking.follow(stream, stop_words, runner)

    def tag_posts(stream, runner):
        return phrases.tag_live_posts(
            stream, top_phrases, str(tmp_path / "tags"), runner
        )

    jobs = (
        profiles.follow,
        requests.follow,
        leaderboard.follow,
        posts.merge,
        rank_phrases,
        tag_posts,
    )
    recorded_df = read_table(spark, odd_dir, "post_messages")
    # Interleave batches so replies arrive before their requests and old versions after new ones.
    for messages in replay_topic(recorded_df, recorded_df["msg_offset"] % 3):
        posts.seed(read_table(spark, odd_dir, "posts"))
        await_streams([job(messages, run.stage(str(i))) for i, job in enumerate(jobs)])
        for job_index in range(len(jobs)):
            delete_last_commit(run.stage(str(job_index)))

    merged_df = posts.read().select(
        "id_str", "text", "timestamp_ms", "favorite_count", "msg_offset"
    )
    assert_matches_sql(merged_df, stream_jobs_sql.POST_TABLE_MERGE, odd_dir)
    assert_matches_sql(profiles.read(), stream_jobs_sql.STREAM_AUTHOR_UPSERT, odd_dir)
    assert_matches_sql(requests.read(), stream_jobs_sql.STREAM_FIRST_REPLIES, odd_dir)
    assert_matches_sql(leaderboard.read(), stream_jobs_sql.STREAM_TOP_HASHTAGS, odd_dir)
    assert_matches_sql(
        store.read(RANKS_TABLE), stream_jobs_sql.STREAM_TOP_COLLOCATIONS, odd_dir
    )
    tags = phrases.read_live_tags(spark, str(tmp_path / "tags"))
    assert_matches_sql(tags, stream_jobs_sql.STREAM_TAG_POSTS, odd_dir)


def test_archiving_does_not_duplicate_lines_after_crash(spark, topic, run, tmp_path):
    archive = str(tmp_path / "archive")
    for values in (["a\r\nb", "", None], ["a\r\nb", " "]):
        publish_messages(spark, topic, *values)
        ingest.archive_messages(
            topic.read_stream(spark), archive, run
        ).awaitTermination()
        delete_last_commit(run)
    lines = read_archive_lines(spark, archive).select("line")
    assert collect_sorted(lines) == [(" ",), ("a  b",), ("a  b",)]


def test_validation_parses_valid_posts_and_quarantines_raw_values(
    spark, topic, run, tmp_path
):
    path = str(tmp_path / "validated")
    publish_messages(
        spark, topic, post(0, id_str="1", text="", favorite_count=3), "torn {"
    )
    ingest.validate_messages(topic.read_stream(spark), path, run).awaitTermination()
    valid_df = ingest.read_valid_posts(spark, path)
    rejected_df = ingest.read_quarantine(spark, path)
    assert collect_sorted(valid_df.select("id_str", "favorite_count")) == [("1", 3)]
    assert collect_sorted(rejected_df.select("status", "msg_value")) == [
        ("malformed", b"torn {")
    ]


def test_archive_file_is_counted_only_after_it_is_finalized(spark, run, tmp_path):
    archive = tmp_path / "archive"
    sums = phrases.pair_sum_table(spark, str(tmp_path / "sums"))
    archive.mkdir()
    (archive / "feed.0000000000001").write_text('{"text": "gift card"}')
    (archive / "feed.0000000000002.tmp").write_text('{"text": "gift card"}\n{"te')

    def update_pair_sums():
        phrases.stream_archive_pair_sums(
            spark, str(archive), stopwords(spark), sums, run
        ).awaitTermination()
        return collect_sorted(sums.read().select("phrases", "count", "n_files"))

    assert update_pair_sums() == [("gift card", 1, 1)]
    delete_last_commit(run)
    (archive / "feed.0000000000002.tmp").write_text('{"text": "gift card"}\n' * 2)
    (archive / "feed.0000000000002.tmp").rename(archive / "feed.0000000000002")
    assert update_pair_sums() == update_pair_sums() == [("gift card", 3, 2)]


def test_session_continues_across_restart(spark, topic, run, tmp_path):
    path = str(tmp_path / "sessions")
    for seconds in ([0, 1800], [3600, 5400.001], [7800]):
        publish_messages(
            spark, topic, *(post(second, user={"id_str": "u"}) for second in seconds)
        )
        authors.write_sessions(topic.read_stream(spark), path, run).awaitTermination()
    assert collect_sorted(authors.read_sessions(spark, path)) == [
        ("u", START_MS, START_MS + HOUR_MS, 3, 0)
    ]


def test_alert_state_retains_counts_and_last_alert_across_restarts(
    spark, topic, run, tmp_path
):
    rules = table(spark, "track_rules", [{"rule_id": 1, "track": "sale"}])
    path = str(tmp_path / "alerts")
    for window_counts in ({0: 6, 3: 1}, {5: 5, 6: 12, 9: 1}, {12: 6, 13: 7, 16: 1}):
        posts = [
            post(300 * window, text="sale")
            for window in window_counts
            for _ in range(window_counts[window])
        ]
        publish_messages(spark, topic, *posts)
        await_streams(alerts.write_alerts(topic.read_stream(spark), rules, path, run))
    assert collect_sorted(alerts.read_alerts(spark, path)) == [
        (1, START_MS, 6, 0.0),
        (1, START_MS + 30 * MINUTE_MS, 12, 1.0),
        (1, START_MS + 65 * MINUTE_MS, 7, 25 / 12),
    ]


@pytest.mark.parametrize(
    "entries", [["the"] * 20_000, ["the", *map(str, range(20_000))]]
)
def test_streaming_matches_batch_with_large_stopword_list(
    spark, topic, run, tmp_path, entries
):
    publish_messages(spark, topic, post(0, text="The gift @the"))
    stop_words = stopwords(spark, ",".join(entries))
    path = str(tmp_path / "tokens")
    stream_df, batch_df = (
        tokenize(message_posts(messages, "text"), stop_words).select("tokens")
        for messages in (topic.read_stream(spark), topic.read(spark))
    )
    run.to_files(stream_df, path).awaitTermination()
    assert (
        spark.read.parquet(path).collect()
        == batch_df.collect()
        == [(["gift", "@the"],)]
    )


def test_ranking_reads_stored_totals_only_when_candidates_are_exhausted(
    spark, topic, run, tmp_path, monkeypatch
):
    read_calls, original_read = [], UpsertTable.read
    monkeypatch.setattr(
        UpsertTable, "read", lambda self: read_calls.append(1) or original_read(self)
    )
    store = ParquetStore(spark, str(tmp_path / "store"))
    ranking = phrases.LiveCollocations(
        spark, str(tmp_path / "sums"), store, k=1, spare=1
    )

    def publish_and_rank(*texts):
        publish_messages(spark, topic, *({"text": text} for text in texts))
        ranking.follow(
            topic.read_stream(spark), stopwords(spark), run
        ).awaitTermination()
        return store.read(RANKS_TABLE).first().phrases, len(read_calls)

    adjacent_pairs = ["a b"] * 9 + ["c d"] * 7 + ["e f"] * 5 + ["g h"] * 3
    assert publish_and_rank(*adjacent_pairs, "a 1 b", "c 2 d", "e 3 f", "g 4 h") == (
        "a b",
        0,
    )
    assert publish_and_rank("a 5 6 7 b") == ("c d", 0)
    assert publish_and_rank("c 8 9 10 d") == ("e f", 1)


def test_late_row_reads_only_its_own_period_partition(spark, tmp_path):
    log = PeriodPartitionedTable(spark, str(tmp_path), "id bigint", "id div 10")
    log.add(spark.range(100), 0)
    log.add(spark.range(25, 100, 70), 1)
    affected_df = log.around(log.last_changes())
    assert (
        collect_sorted(affected_df.selectExpr("id div 10")) == [(2,)] * 11 + [(9,)] * 11
    )
    assert len(affected_df.inputFiles()) == 4
    log.add(spark.range(0), 2)
    assert log.around(log.last_changes()).isEmpty() and log.read().count() == 102


def test_offsets_are_compared_only_within_a_partition(spark, run, tmp_path):
    window = {
        "start": "2024-01-01T00:00:00Z",
        "end": "2024-01-01T00:01:00Z",
        "id_str": "1",
    }
    # Synthetic Kafka records: (partition, offset, timestamp, count). One timestamp is out of order.
    records = [(0, 900, 10, 3), (1, 4, 30, 5), (1, 5, 20, 8)]
    rows = [
        (*metadata, json.dumps({**window, "count": n, "text": str(n)}))
        for *metadata, n in records
    ]
    batch_df = spark.createDataFrame(
        rows, "partition int, offset bigint, at bigint, json string"
    )
    fields = (
        "timestamp(at) AS timestamp",
        "binary(NULL) AS key",
        "binary(json) AS value",
    )
    batch_df = batch_df.selectExpr("*", *fields)
    batch_df.write.parquet(str(tmp_path / "records"))
    stream_df = spark.readStream.schema(batch_df.schema).parquet(
        str(tmp_path / "records")
    )
    messages = KafkaTopic.as_messages(stream_df)

    series = counts.count_series(spark, str(tmp_path / "series"))
    posts = ingest.PostTable(spark, str(tmp_path / "posts"))
    live_chart = chart.LiveChart(spark, str(tmp_path / "chart"), points=2)
    queries = [
        posts.merge(messages, run.stage("posts")),
        live_chart.follow(messages, run.stage("chart")),
    ]
    await_streams(
        [*queries, counts.consume_counts(messages, series, run.stage("series"))]
    )
    assert collect_sorted(series.read().select("count")) == [(8,)]
    assert collect_sorted(posts.read().select("text")) == [("8",)]
    assert collect_sorted(live_chart.read().select("place", "count")) == [
        (-2, 5),
        (-1, 8),
    ]
    batch_points = latest_points(
        parse_count_messages(KafkaTopic.as_messages(batch_df)), n=2
    )
    assert collect_sorted(batch_points.select("position", "count")) == [(1, 5), (2, 8)]


def test_live_chart_handles_block_boundaries_and_crashes(
    spark, odd_dir, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(chart, "BLOCK_POINTS", 1)
    recorded_df = read_table(spark, odd_dir, "count_messages")
    offset = recorded_df["msg_offset"]
    for messages in replay_topic(
        recorded_df, (offset > 30).cast("int") + (offset > 50).cast("int")
    ):
        live_chart = chart.LiveChart(spark, str(tmp_path / "chart"))
        live_chart.follow(messages, run).awaitTermination()
        delete_last_commit(run)
    assert_matches_sql(
        live_chart.read_frames(), stream_jobs_sql.STREAM_CHART_SERIES, odd_dir
    )
    expected_df = latest_points(parse_count_messages(recorded_df)).select(
        "msg_offset", "minute_of_day", "count"
    )
    assert collect_sorted(
        live_chart.read().select(*expected_df.columns)
    ) == collect_sorted(expected_df)
