"""Tests for archives, topics and stored tables. All posts and truncated lines are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from chatterlens.jobs import phrases
from chatterlens.jobs.compaction import COMPACT_TABLE, compact_archive
from chatterlens.jobs.feed import publish_tracked_posts
from chatterlens.operators.feed_health import classify_messages
from chatterlens.operators.posts import with_post
from chatterlens.operators.rules import filter_by_track
from chatterlens.schemas import POST_FIELDS
from chatterlens.session import temporary_settings
from chatterlens.sources import files, sizes
from chatterlens.sources.archive import (
    read_archive_with_inferred_schema,
    read_archive_lines,
    read_post_archive,
    register_post_table,
    warn_if_no_finalized_files,
)
from chatterlens.sources.replay import write_scratch_archive
from chatterlens.sources.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from chatterlens.sources.stopwords import read_stopwords
from chatterlens.sources.stores import JdbcStore, ParquetStore, open_store
from chatterlens.sources.tables import read_stopword_table, read_table
from chatterlens.sources.topics import FolderTopic, KafkaTopic, open_topic
from chatterlens.sources.upserts import UpsertTable
from chatterlens.sources.versions import VersionedFolder
from tests.odd_tables import make_message
from tests.support import publish_messages, physical_plan, collect_sorted, table


def write_lines(path: Path, *posts: dict | str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(p if isinstance(p, str) else json.dumps(p) for p in posts)
    )


@pytest.fixture
def archive(tmp_path):
    folder = tmp_path / "the archive"
    truncated = '{"id_str":"2","te'
    wrong_type = {"id_str": "3", "user": {"followers_count": "x"}}
    write_lines(
        folder / "feed.1513750000000", {"id_str": "1", "text": "a"}, "", truncated
    )
    write_lines(folder / "feed.1513750000001.tmp", wrong_type)
    return folder


def test_in_progress_files_are_skipped_without_being_opened(spark, archive):
    all_posts = read_post_archive(spark, str(archive), finished_only=False)
    assert collect_sorted(all_posts.select("id_str")) == [
        (None,),
        (None,),
        ("1",),
        ("3",),
    ]
    finalized_posts = read_post_archive(spark, str(archive))
    (archive / "feed.1513750000001.tmp").rename(archive / "feed.1513750000001")
    assert collect_sorted(finalized_posts.select("id_str")) == [
        (None,),
        (None,),
        ("1",),
    ]
    assert finalized_posts.columns == list(POST_FIELDS)


def test_schema_inference_includes_undeclared_fields(spark, archive):
    write_lines(archive / "feed.1513750000002", {"id_str": "4", "editable": True})
    inferred_df = (
        read_archive_with_inferred_schema(spark, str(archive))
        .select("id_str", "editable")
        .dropna("all")
    )
    assert collect_sorted(inferred_df) == [("1", None), ("4", True)]


def test_registered_view_exposes_all_archive_files_to_sql(spark, archive):
    register_post_table(spark, "archived", os.path.relpath(archive))
    posts = spark.sql("SELECT * FROM archived")
    assert posts.dtypes == table(spark, "posts", []).dtypes
    assert collect_sorted(posts.select("id_str")) == [(None,), ("1",), ("3",)]

    write_lines(archive / "later", {"coordinates": {"coordinates": [-104.5, 39]}})
    coordinates = spark.sql("SELECT coordinates.coordinates FROM archived").dropna()
    assert collect_sorted(coordinates) == [([-104.5, 39.0],)]
    register_post_table(spark, "archived", str(archive))
    assert spark.table("archived").count() == 4
    spark.sql("DROP VIEW archived")
    assert len(list(archive.iterdir())) == 3


def test_line_that_is_not_a_single_json_object_yields_one_null_row(spark, tmp_path):
    post = '{"id_str":"1","text":"a","timestamp_ms":"5"}'
    lines = [f"[{post},{post}]", "[]", f"{post} junk", post[:-1], f"{post},{post}]"]
    write_lines(tmp_path / "feed.1513750000000", " \t", *lines)
    register_post_table(spark, "loose", str(tmp_path))
    assert (
        spark.sql("SELECT * FROM loose").collect() == [(None,) * len(POST_FIELDS)] * 5
    )
    messages = table(spark, "post_messages", [make_message(0, line) for line in lines])
    assert [row.status for row in classify_messages(messages).collect()] == [
        "malformed"
    ] * 5


def test_file_names_preserve_special_characters(spark, tmp_path):
    write_lines(tmp_path / "a b+é%41.123456789 12%", "line")
    assert (
        read_archive_lines(spark, str(tmp_path)).first().file_name
        == "a b+é%41.123456789 12%"
    )


def test_warns_when_archive_has_no_finalized_files(spark, tmp_path):
    write_lines(tmp_path / "posts.json", {"text": "a"})
    with pytest.warns(UserWarning, match="finished"):
        warn_if_no_finalized_files(spark, str(tmp_path))


def test_line_truncated_at_any_position_yields_null_row(spark, tmp_path):
    post = {
        "id_str": "1",
        "text": 'a "é" }',
        "user": {"id_str": "2", "verified": True, "followers_count": 31},
        "entities": {"urls": [{"url": "x"}]},
        "coordinates": {"coordinates": [1.5, -2.5]},
        "retweeted_status": {"id_str": "3"},
    }
    line = json.dumps(post)
    write_lines(
        tmp_path / "feed.1513750000000", *(line[:end] for end in range(1, len(line)))
    )
    null_rows = [(None,) * len(POST_FIELDS)] * (len(line) - 1)
    assert read_post_archive(spark, str(tmp_path)).collect() == null_rows
    register_post_table(spark, "torn", str(tmp_path))
    assert spark.table("torn").collect() == null_rows
    assert spark.table("torn").count() == len(null_rows)


def test_compaction_keeps_latest_record_when_files_are_split_across_tasks(
    spark, tmp_path
):
    posts = [
        {"id_str": str(i % 5), "favorite_count": i, "timestamp_ms": "0"}
        for i in range(400)
    ]
    write_lines(tmp_path / "archive" / "feed.0000000000001", *posts)
    write_lines(tmp_path / "archive" / "feed.0000000000002", {"id_str": "0"})
    store = ParquetStore(spark, str(tmp_path / "store"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        for _ in range(2):
            compact_archive(spark, str(tmp_path / "archive"), store)
    compacted_df = ParquetStore(spark, store.path).read(COMPACT_TABLE)
    assert compacted_df.columns == [*POST_FIELDS, "day"]
    assert all("/day=" in path for path in compacted_df.inputFiles())
    assert collect_sorted(
        compacted_df.selectExpr("id_str", "favorite_count", "string(day)")
    ) == [
        ("0", None, None),
        *((str(i), 395 + i, "1970-01-01") for i in range(1, 5)),
    ]


def test_large_file_is_split_into_parts_preserving_line_order(spark):
    lines = spark.range(500).selectExpr(
        "'a b.1%' AS file_name", "-id AS line_no", "string(id) AS line"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        path = write_scratch_archive(lines, keep_order=True)
    archived_lines = read_archive_lines(spark, path, finished_only=False)
    assert len(archived_lines.inputFiles()) == 8
    assert [row[:2] for row in archived_lines.orderBy("line_no").collect()] == [
        ("a b.1%", str(i)) for i in reversed(range(500))
    ]


def test_reads_stopword_file(spark, tmp_path):
    write_lines(tmp_path / "words.csv", 'a, "b" ,,\tC', "", "a,rt")
    words = read_stopwords(spark, str(tmp_path / "words.csv"))
    expected = ['"b"', "C", "a", "amp", "gt", "rt", "target"]
    assert (
        sorted(words.inline)
        == [row[0] for row in collect_sorted(words.table())]
        == expected
    )
    assert sorted(words.without("rt").inline) == [
        word for word in expected if word != "rt"
    ]


def test_published_posts_round_trip(spark, odd_dir, tmp_path):
    posts = read_table(spark, odd_dir, "posts")
    topic = FolderTopic(str(tmp_path))
    publish_tracked_posts(posts, topic, "gift card,café")
    sent = filter_by_track(posts, "gift card,café")
    received = with_post(topic.read(spark), POST_FIELDS).select("post.*")
    assert sent.count() == received.count() > 100
    assert sent.exceptAll(received).isEmpty()


def test_folder_topic_orders_messages_and_is_idempotent_per_token(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_messages(spark, topic, "a", "b", None)
    publish_messages(spark, topic)
    for _ in range(2):
        topic.publish(
            spark.sql("SELECT 'k' AS msg_key, 'c' AS msg_value"), token="batch-1"
        )
    messages = (
        topic.read(spark).orderBy("msg_offset").select("msg_key", "msg_value").collect()
    )
    assert messages == [(None, b"a"), (None, b"b"), (None, None), (b"k", b"c")]
    assert topic.read_last_publication(spark).count() == 1
    assert len(os.listdir(topic.path)) == 2


def test_kafka_topic_options_and_columns(spark):
    servers = "a.example:9092,b.example:9092"
    topic = open_topic(f"kafka://{servers}/posts", {"maxOffsetsPerTrigger": "9"})
    common_options = {"kafka.bootstrap.servers": servers, "maxOffsetsPerTrigger": "9"}
    assert topic.writer_options() == {**common_options, "topic": "posts"}
    assert topic.reader_options() == {
        **common_options,
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    records = spark.sql(
        "SELECT 7L offset, timestamp_millis(5) timestamp, X'6B' key, X'76' value"
    )
    messages = KafkaTopic.as_messages(records.selectExpr("*", "2 AS `partition`"))
    assert collect_sorted(messages) == [(7, 5, b"k", b"v", 2)]
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic("kafka://a.example:9092")


def test_phrase_job_writes_same_tables_to_jdbc_and_parquet(spark, odd_dir, tmp_path):
    # Derby runs embedded in this process, so no server is started and no port is opened.
    jdbc_store = open_store(spark, "jdbc:derby:memory:phrases;create=true")
    parquet_store = open_store(spark, str(tmp_path))
    assert isinstance(jdbc_store, JdbcStore)
    archive = write_scratch_archive(read_table(spark, odd_dir, "archive_lines"))
    for store in (parquet_store, jdbc_store, jdbc_store):
        phrases.run_phrase_job(
            spark, archive, read_stopword_table(spark, odd_dir), store
        )
        phrases.store_highlights(store)
    for name in (phrases.STATS_TABLE, phrases.TAGGED_TABLE, phrases.HIGHLIGHTS_TABLE):
        assert (
            collect_sorted(jdbc_store.read(name))
            == collect_sorted(parquet_store.read(name))
            != []
        )
    partitioned_df = jdbc_store.read(phrases.TAGGED_TABLE, split_by="text")
    assert collect_sorted(partitioned_df) == collect_sorted(
        parquet_store.read(phrases.TAGGED_TABLE)
    )
    assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() > 8


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('on purpose')) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        store.replace("numbers", failing_df)
    assert collect_sorted(store.read("numbers")) == [(0,), (1,)]


def test_store_deletes_only_versions_it_wrote(spark, tmp_path):
    ParquetStore(spark, str(tmp_path)).replace("numbers", spark.range(1))
    store = ParquetStore(spark, str(tmp_path))
    for size in range(2, 6):
        store.replace("numbers", spark.range(size))
    assert store.read("numbers").count() == 5
    assert sorted(
        int(name.split("-")[1]) for name in os.listdir(tmp_path / "numbers")
    ) == [0, 3, 4]
    superseded_versions = VersionedFolder(spark, str(tmp_path / "numbers")).replaced()
    assert [version.last for version in superseded_versions] == [0, 3]


def test_upserts_survive_replays_restarts_and_compaction(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, str(tmp_path), ["id"], ["sum(n) AS n"], fan_in=2)

    totals = open_table()
    # Simulate an orphaned directory left by an incomplete write.
    (tmp_path / "000000000-000000009-abc").mkdir()
    for size, batch_id in enumerate([0, 1, 2, 3, 4, 5, 7], start=1):
        batch = spark.range(size).selectExpr("id", "1L AS n")
        totals.add(batch, batch_id)
        open_table().add(batch, batch_id)
        assert totals.last_changes().count() == size
    assert collect_sorted(open_table().read()) == [(key, 7 - key) for key in range(7)]
    versions = VersionedFolder(spark, str(tmp_path)).current()
    assert [version[:2] for version in versions] == [(0, 3), (4, 5), (7, 7)]
    with pytest.raises(ValueError, match="another checkpoint"):
        totals.add(batch, 0)


def test_small_upsert_does_not_shuffle_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 10_000)
    totals = UpsertTable(spark, str(tmp_path), ["id"], ["sum(n) AS n"])
    totals.add(spark.range(50_000).selectExpr("id", "1L AS n"), 0)
    totals.add(spark.range(-1, 2).selectExpr("id", "5L AS n"), 1)
    assert "LeftAnti, BuildRight" in physical_plan(totals.read())
    assert totals.read().count() == 50_001
    assert collect_sorted(totals.read().filter("id < 3")) == [
        (-1, 5),
        (0, 6),
        (1, 6),
        (2, 1),
    ]


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        state = IterationState(spark.range(1))
        first_file = state.rows.inputFiles()[0]
        state.advance(state.rows.selectExpr("id + 1 AS id"))
        second_file = state.rows.inputFiles()[0]
        assert not files.exists(spark, first_file) and collect_sorted(state.rows) == [
            (1,)
        ]
    assert not files.exists(spark, second_file)
    assert unscoped_df.count() == 1
    assert get_shared_folder(spark).removeprefix("file:") in unscoped_df.inputFiles()[0]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
