"""Tests for story tracking on a synthetic topic with known stories and on the sample dataset."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from chatterlens.functions.clock import HOUR_MS
from chatterlens.plans.stream_jobs import story_tracking
from chatterlens.sources.topics import FolderTopic
from chatterlens.sources.upserts import BatchStateTable
from chatterlens.streaming.runner import StreamRun
from chatterlens.streaming.stories import StoryTracker
from tests.support import (
    publish_messages,
    delete_last_commit,
    collect_sorted,
    stopwords,
)

# One entry per hour, mapping post text to the number of authors who post it.
HOURLY_POST_COUNTS = [
    {"fire hall smoke road shut jam": 3, "cute cat video": 4, "only two say this": 2},
    {"fire hall smoke road shut jam town": 5},
    {"fire hall smoke town": 4, "road shut jam": 3, "cute cat video": 3},
    {"fire hall smoke town road shut jam": 4},
    {},
    {},
    {},
    {"closing time": 1},
]
FUTURE_DATED_POST = {
    "id_str": "x",
    "text": "wrong clock",
    "timestamp_ms": "9999999999999",
}


def make_messages_for_hour(hour: int) -> list[dict]:
    posts = [
        (text, f"u{i}")
        for text, n_authors in HOURLY_POST_COUNTS[hour].items()
        for i in range(n_authors)
    ]
    posts += [("one account repeats itself", "bot")] * 9
    time_ms = hour * HOUR_MS
    return [
        {
            "id_str": f"{hour}-{i}",
            "text": text,
            "user": {"id_str": author},
            "timestamp_ms": time_ms,
        }
        for i, (text, author) in enumerate(posts)
    ]


@pytest.mark.parametrize("deliveries", [[range(8)], [[0], [1, 2, 3], [4, 5, 6, 7]]])
def test_stories_emerge_grow_split_merge_and_fade(spark, tmp_path, deliveries):
    topic = FolderTopic(str(tmp_path / "posts"))
    runner = StreamRun(str(tmp_path / "checkpoint"))
    for hours in deliveries:
        messages = [
            message for hour in hours for message in make_messages_for_hour(hour)
        ]
        publish_messages(spark, topic, FUTURE_DATED_POST, *messages)
        tracker = StoryTracker(
            spark, str(tmp_path / "stories"), period_ms=HOUR_MS, max_gap=1
        )
        tracker.follow(
            topic.read_stream(spark), stopwords(spark), runner
        ).awaitTermination()
        delete_last_commit(runner)

    events = collect_sorted(tracker.read_events())
    assert [(row[0], row[1] // HOUR_MS, *row[2:5]) for row in events] == [
        ("0:cat", 0, "emerged", None, 4),
        ("0:cat", 2, "shrank", None, 3),
        ("0:cat", 3, "faded", None, 0),
        ("0:fire", 0, "emerged", None, 3),
        ("0:fire", 1, "grew", None, 5),
        ("0:fire", 2, "shrank", None, 4),
        ("0:fire", 3, "held", None, 4),
        ("0:fire", 4, "faded", None, 0),
        ("2:jam", 2, "split", "0:fire", 3),
        ("2:jam", 3, "merged", "0:fire", 0),
    ]
    assert events[0][-1] == "cat cute video"

    publish_messages(
        spark, topic, {"id_str": "late", "text": "cat video", "timestamp_ms": 5}
    )
    tracker.follow(
        topic.read_stream(spark), stopwords(spark), runner
    ).awaitTermination()
    posts_per_story = Counter(
        row.story_id for row in tracker.read_posts().collect() if row.id_str
    )
    assert posts_per_story == {"0:cat": 8, "0:fire": 16, "2:jam": 3}
    assert collect_sorted(tracker.read_events()) == events
    pending_df = BatchStateTable(spark, str(tmp_path / "stories" / "waiting")).read()
    assert pending_df.selectExpr("min(period)").first()[0] == 6


def test_every_story_has_one_start_event_and_bounded_gaps(spark, data_dir):
    stories = defaultdict(list)
    tracking_df = story_tracking(spark, data_dir)
    assert tracking_df.filter("n_posts > 0 AND id_str IS NULL").isEmpty()
    for story_id, start_ms, event, related_id, *_ in collect_sorted(
        tracking_df.drop("id_str").distinct()
    ):
        stories[story_id].append((start_ms // (2 * HOUR_MS), event, related_id))
    assert len(stories) > 3
    for history in stories.values():
        periods, events, related_id = zip(*history)
        assert all(1 <= later - earlier <= 7 for earlier, later in pairwise(periods))
        assert events[0] in ("emerged", "split")
        assert set(events[1:-1]) <= {"grew", "held", "shrank"}
        assert set(related_id) - {None} <= stories.keys()
