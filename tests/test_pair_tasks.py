"""Queries over all word pairs take more tasks for more text, and return the same rows."""

from __future__ import annotations

import random

import pytest

from chatterlens.operators import tagging, tokens
from chatterlens.plans import phrases, phrases_sql, tagging_sql
from chatterlens.plans.tagging import tag_posts_all_phrases
from chatterlens.session import shuffle_partitions
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql

NUM_TASKS = 23


@pytest.fixture
def check_in_small_tasks(spark, tmp_path, monkeypatch):
    """Compare a query with its SQL, on posts that have the text for ``TASKS`` tasks."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(30)]
    posts = [
        {
            "id_str": rng.choice([None, str(n // 2)]),
            "text": " ".join(rng.choices(words, k=6)) + rng.choice(["", " gift card"]),
            "timestamp_ms": str(n * 3_000_000),
            "user": {"id_str": rng.choice([None, *"abcde"])},
        }
        for n in range(200)
    ]
    folder = write_tables(tmp_path, posts=posts)
    size = sum(len(post["text"]) for post in posts)
    monkeypatch.setattr(tokens, "TEXT_BYTES_PER_TASK", size // NUM_TASKS + 1)

    def check(query, sql):
        context = spark.sparkContext
        before = shuffle_partitions(spark)
        context.setJobGroup(query.__name__, "small tasks")
        result = query(spark, folder)
        assert_matches_sql(result, sql, folder)
        context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
        stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
        assert NUM_TASKS in {stage.numTasks for stage in stages if stage}
        assert not result.isEmpty() and shuffle_partitions(spark) == before

    return check


def test_tags_come_from_both_common_and_rare_pairs(check_in_small_tasks, monkeypatch):
    monkeypatch.setattr(tagging, "MAX_HOT_KEYS", 40)
    check_in_small_tasks(tag_posts_all_phrases, tagging_sql.TAG_POSTS_ALL_PHRASES)


def test_rolling_collocations_take_more_tasks_for_more_text(check_in_small_tasks):
    check_in_small_tasks(phrases.rolling_collocations, phrases_sql.ROLLING_COLLOCATIONS)


def test_fixed_phrases_take_more_tasks_for_more_text(check_in_small_tasks):
    check_in_small_tasks(phrases.fixed_phrases, phrases_sql.FIXED_PHRASES)
