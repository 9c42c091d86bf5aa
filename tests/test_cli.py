"""End-to-end CLI tests, from the feed to the dashboard."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from chatterlens import commands
from chatterlens.cli import build_parser, main
from chatterlens.jobs.compaction import COMPACT_TABLE
from chatterlens.jobs.phrases import RANKS_TABLE, STATS_TABLE, TAGGED_TABLE
from chatterlens.plans import stream_jobs_sql as sql
from chatterlens.plans.catalog import public_functions
from chatterlens.plans.common_sql import MESSAGES, tagged, top_phrases
from chatterlens.sources.stores import ParquetStore
from chatterlens.sources.topics import FolderTopic
from chatterlens.streaming import alerts, authors, counts, ingest, phrases
from chatterlens.streaming.chart import LiveChart
from tests.odd_tables import STOPWORD_LINES, make_message, write_tables
from tests.support import assert_matches_sql, publish_messages, collect_sorted


def run_command(command: str, *flags: str, **options: object) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([command, *flags, *option_args])


@pytest.mark.parametrize("name", public_functions(commands))
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_command(name.replace("_", "-"), "--help")
    assert "options:" in capsys.readouterr().out


def test_streams_default_to_one_minute_trigger_without_drain():
    args = build_parser().parse_args("count --topic a --to b --checkpoint c".split())
    assert (args.every, args.drain) == ("1 minute", False)


def test_dashboard_command_matches_individual_jobs(spark, odd_dir, tmp_path, capsys):
    def read_stdout_json():
        return json.loads(capsys.readouterr().out)

    topic = tmp_path / "posts"
    archive = tmp_path / "archive"
    stopwords_path = tmp_path / "words.csv"
    stopwords_path.write_text("\n".join(STOPWORD_LINES))
    run_command("feed", posts=f"{odd_dir}/posts.parquet", to=topic)
    run_command(
        "land", "--drain", topic=topic, archive=archive, checkpoint=tmp_path / "c1"
    )
    run_command(
        "count",
        "--drain",
        topic=topic,
        to=tmp_path / "counts",
        checkpoint=tmp_path / "c2",
    )
    run_command(
        "collocations", archive=archive, stopwords=stopwords_path, store=tmp_path
    )
    run_command("chart", "--by-window", topic=tmp_path / "counts")
    expected = read_stdout_json()
    run_command("highlights", store=tmp_path)
    expected += read_stdout_json()
    assert len(expected) > 21

    outputs = ("count_topic", "archive", "store", "checkpoint")
    paths = {name: tmp_path / "all" / name for name in outputs}
    for _ in range(2):
        run_command("dashboard", topic=topic, stopwords=stopwords_path, **paths)
        panels = read_stdout_json()
        fields = ("position", "minute_of_day", "phrases", "count", "text")
        assert [[*map(e.get, fields)] for e in panels] == [
            [*map(e.get, fields)] for e in expected
        ]


def read_series(spark, path):
    return counts.count_series(spark, path).read().drop("msg_partition", "msg_time")


def read_statuses(spark, path):
    return spark.read.parquet(path).select("msg_offset", "status", "id_str")


def read_merged(spark, path):
    posts = ingest.PostTable(spark, path).read()
    return posts.select(
        "id_str", "text", "timestamp_ms", "favorite_count", "msg_offset"
    )


def make_table_reader(table_cls):
    return lambda spark, path: table_cls(spark, path).read()


RULES = {"rules": "track_rules"}
STREAM_COMMANDS = {
    "count-to-files": (
        {},
        counts.read_count_files,
        sql.MENTION_COUNT_FIVE_MINUTE_FILES,
    ),
    "validate": ({}, read_statuses, sql.MESSAGE_QUARANTINE),
    "merge-posts": ({"seed": "posts"}, read_merged, sql.POST_TABLE_MERGE),
    "count-series": ({"topic": "count_messages"}, read_series, sql.STREAM_COUNT_UPSERT),
    "live-chart": (
        {"topic": "count_messages"},
        lambda spark, path: LiveChart(spark, path).read_frames(),
        sql.STREAM_CHART_SERIES,
    ),
    "hashtag-board": (
        {},
        make_table_reader(phrases.HashtagLeaderboard),
        sql.STREAM_TOP_HASHTAGS,
    ),
    "rule-counts": (
        RULES,
        lambda spark, path: spark.read.parquet(path),
        sql.STREAM_RULE_SLIDING_COUNTS,
    ),
    "spike-alerts": (RULES, alerts.read_alerts, sql.STREAM_SPIKE_ALERTS),
    "sessions": ({}, authors.read_sessions, sql.STREAM_AUTHOR_SESSIONS),
    "profiles": ({}, make_table_reader(authors.AuthorTable), sql.STREAM_AUTHOR_UPSERT),
    "requests": ({}, make_table_reader(authors.RequestTable), sql.STREAM_FIRST_REPLIES),
}


@pytest.mark.parametrize("command", STREAM_COMMANDS)
def test_stream_command_output_matches_reference_sql(spark, odd_dir, tmp_path, command):
    tables, read_output, expected_sql = STREAM_COMMANDS[command]
    inputs = {"topic": "post_messages", **tables}
    options = {option: f"{odd_dir}/{name}.parquet" for option, name in inputs.items()}
    run_command(
        command,
        "--drain",
        output=tmp_path / "output",
        checkpoint=tmp_path / "c",
        **options,
    )
    output_df = read_output(spark, str(tmp_path / "output"))
    assert_matches_sql(output_df, expected_sql, odd_dir)
    assert not output_df.isEmpty()


def test_archive_commands_read_both_landed_and_collector_files(spark, tmp_path, capsys):
    topic = FolderTopic(str(tmp_path / "t"))
    archive = tmp_path / "a"
    stopwords_path = tmp_path / "words"
    stopwords_path.write_text("the")
    archive.mkdir()
    (archive / "feed.0000000000001").write_text('{"id_str":"1","text":"gift card "}')
    (archive / "feed.0000000000002.tmp").write_text(
        '{"id_str":"2","text":"gift card "}'
    )
    publish_messages(spark, topic, {"id_str": "3", "text": "gift red card "})
    run_command(
        "land", "--drain", topic=topic.path, archive=archive, checkpoint=tmp_path / "c1"
    )

    store = ParquetStore(spark, str(tmp_path / "store"))
    sums_path = str(tmp_path / "sums")
    run_command(
        "collocations", archive=archive, stopwords=stopwords_path, store=store.path
    )
    run_command("compact", archive=archive, output=store.path)
    state_paths = {"output": sums_path, "checkpoint": tmp_path / "c2"}
    run_command(
        "pair-sums", "--drain", archive=archive, stopwords=stopwords_path, **state_paths
    )
    run_command(
        "sql",
        archive=archive,
        name="mixed",
        query="SELECT count(id_str) AS n FROM mixed",
    )
    assert store.read(STATS_TABLE).select("phrases", "count").collect() == [
        ("gift card", 2)
    ]
    assert collect_sorted(store.read(COMPACT_TABLE).select("id_str")) == [
        ("1",),
        ("3",),
    ]
    file_counts = (
        phrases.pair_sum_table(spark, sums_path).read().select("phrases", "n_files")
    )
    assert collect_sorted(file_counts) == [
        ("gift card", 2),
        ("gift red", 1),
        ("red card", 1),
    ]
    assert json.loads(capsys.readouterr().out) == {"n": 3}


def test_collocations_stores_and_tags_thousands_of_phrases(spark, tmp_path):
    texts = [f"a{n}x {gap} b{n}x " for n in range(2_100) for gap in ("", f"c{n}")]
    (tmp_path / "feed.0000000000001").write_text(
        "\n".join(json.dumps({"text": t}) for t in texts)
    )
    (tmp_path / "words").write_text("the")
    store = ParquetStore(spark, str(tmp_path / "store"))
    run_command(
        "collocations",
        archive=tmp_path,
        stopwords=tmp_path / "words",
        store=store.path,
        top=2_000,
    )
    assert (store.read(STATS_TABLE).count(), store.read(TAGGED_TABLE).count()) == (
        2_000,
        4_000,
    )


def test_live_tags_uses_phrases_from_live_collocations(
    spark, odd_dir, tmp_path, capsys
):
    topic = f"{odd_dir}/post_messages.parquet"
    stopwords_path = tmp_path / "words"
    store = tmp_path / "store"
    stopwords_path.write_text("\n".join(STOPWORD_LINES))
    for run_dir in (tmp_path / "first", tmp_path / "second"):
        state_paths = {"sums": run_dir / "sums", "checkpoint": run_dir / "checkpoint"}
        run_command(
            "live-collocations",
            "--drain",
            topic=topic,
            stopwords=stopwords_path,
            store=store,
            **state_paths,
        )
    tags_path = tmp_path / "tags"
    run_command(
        "live-tags",
        "--drain",
        topic=topic,
        store=store,
        output=tags_path,
        checkpoint=tmp_path / "c",
    )
    expected_sql = tagged(MESSAGES, top_phrases(MESSAGES))
    tags_df = phrases.read_live_tags(spark, str(tags_path)).select(
        "msg_offset", "phrases"
    )
    assert_matches_sql(
        tags_df, f"SELECT msg_offset, phrases FROM ({expected_sql})", odd_dir
    )

    run_command("replaced-versions", table=store / RANKS_TABLE)
    assert capsys.readouterr().out.split() == [
        str(min((store / RANKS_TABLE).iterdir()))
    ]


def test_live_feed_matches_batch_feed(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    batch_topic = FolderTopic(str(tmp_path / "batch"))
    live_topic = FolderTopic(str(tmp_path / "live"))
    run_command(
        "feed",
        posts=shutil.copy(f"{odd_dir}/posts.parquet", input_dir),
        to=batch_topic.path,
    )
    run_command(
        "live-feed",
        "--drain",
        posts=input_dir,
        to=live_topic.path,
        checkpoint=tmp_path / "c",
    )
    values = [
        collect_sorted(topic.read(spark).select("msg_value"))
        for topic in (batch_topic, live_topic)
    ]
    assert values[0] == values[1] != []


def test_console_sink_prints_running_counts_without_truncation(tmp_path):
    write_tables(
        tmp_path, post_messages=[make_message(1, {"timestamp_ms": 1_704_067_259_999})]
    )
    command = (
        "count-to-console --drain --topic post_messages.parquet --checkpoint checkpoint"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-m", "chatterlens", *command.split()],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(commands.__file__).parents[1])},
        text=True,
        timeout=300,
    )
    window = '"start":"2023-12-31T17:00:00.000Z","end":"2023-12-31T17:05:00.000Z"'
    assert f'|{{{window},"count":1}}|' in stdout


def test_queries_run_by_name(spark, odd_dir, tmp_path):
    run_command(
        "query", name="top_collocations", data_dir=odd_dir, output=tmp_path / "top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 25
    with pytest.raises(SystemExit, match="choose from"):
        run_command("query", name="nothing", data_dir=odd_dir)
