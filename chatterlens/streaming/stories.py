"""Track stories in the post stream as they emerge, grow, split, merge and fade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.clock import HOUR_MS, MINUTE_MS
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.posts import message_posts, with_valid_millis
from chatterlens.operators.stories import (
    assign_posts,
    continue_stories,
    describe_episodes,
    episode_words,
)
from chatterlens.operators.tokens import tokenize_without_links_or_mentions
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.upserts import (
    AppendTable,
    BatchStateTable,
    PeriodPartitionedTable,
)
from chatterlens.streaming.runner import StreamRun

_WORD_SCHEMA = "period bigint, word string, episode string, authors bigint"


class StoryTracker:
    """Maintains story events and their member posts; see ``operators.stories`` for the algorithm.

    Posts are buffered until one arrives that is ``tolerance_ms`` past the end of their period. A
    post timestamped well after its own arrival does not advance this watermark. A period's events
    are emitted once, when it closes, and a story may be inactive for ``max_gap`` periods. A late
    post for a closed period is still assigned to its story, but emitted counts are not updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_ms: int = 2 * HOUR_MS,
        tolerance_ms: int = 10 * MINUTE_MS,
        max_gap: int = 6,
    ) -> None:
        self._period_ms = period_ms
        self._tolerance_ms = tolerance_ms
        self._max_gap = max_gap
        self._waiting = BatchStateTable(spark, f"{path}/waiting")
        self._clock = BatchStateTable(spark, f"{path}/clock")
        self._recent = BatchStateTable(spark, f"{path}/recent")
        self._words = PeriodPartitionedTable(
            spark, f"{path}/words", _WORD_SCHEMA, "period"
        )
        self._members = AppendTable(spark, f"{path}/members")
        self._events = AppendTable(spark, f"{path}/events")

    def _closing_periods(self, posts: DataFrame, batch_id: int) -> range:
        """Advance the stored watermark and return the periods that this batch closes."""
        previous_watermark = self._clock.before(batch_id)
        first_open = (
            0 if previous_watermark is None else previous_watermark.first().first_open
        )
        non_future_posts = posts.filter(f"millis <= arrived + {self._tolerance_ms}")
        watermark_period_expr = (
            f"(max(millis) - {self._tolerance_ms}) div {self._period_ms}"
        )
        watermark = non_future_posts.selectExpr(
            f"greatest({watermark_period_expr}, {first_open}) AS first_open"
        )
        self._clock.hand_on(watermark, batch_id)
        return range(first_open, self._clock.read().first().first_open)

    def _tell(
        self, closing_periods: range, assigned_posts: DataFrame, batch_id: int
    ) -> None:
        """Write the closing periods' events and save the episodes that may continue as state."""
        episodes = describe_episodes(self._words.last_changes(), assigned_posts)
        previous_episodes = self._recent.before(batch_id)
        if previous_episodes is None:
            previous_episodes = episodes.selectExpr("*", "episode AS story_id").filter(
                "false"
            )
        previous_words = self._words.in_periods(
            range(closing_periods.start)[-self._max_gap - 1 :]
        )
        words = previous_words.unionByName(self._words.last_changes())
        events = continue_stories(
            words, episodes, previous_episodes, closing_periods, self._max_gap
        )
        self._events.add(events, batch_id)
        emitted_episodes = (
            self._events.last_changes()
            .filter("episode IS NOT NULL")
            .select(*previous_episodes.columns)
        )
        within_gap = f"period >= {closing_periods.stop - self._max_gap - 1}"
        self._recent.hand_on(
            previous_episodes.unionByName(emitted_episodes).filter(within_gap), batch_id
        )

    def _add_batch(self, new_posts: DataFrame, batch_id: int) -> None:
        buffered_posts = self._waiting.before(batch_id)
        posts = materialize(
            new_posts
            if buffered_posts is None
            else new_posts.unionByName(buffered_posts)
        )
        closing_periods = self._closing_periods(posts, batch_id)
        ready_posts = posts.filter(f"period < {closing_periods.stop}")
        should_emit = bool(closing_periods) or buffered_posts is None
        if should_emit:
            self._words.add(
                episode_words(ready_posts.filter(f"period >= {closing_periods.start}")),
                batch_id,
            )
        self._members.add(
            assign_posts(ready_posts, self._words.around(ready_posts)), batch_id
        )
        if should_emit:
            self._tell(closing_periods, self._members.last_changes(), batch_id)
        self._waiting.hand_on(
            posts.filter(f"period >= {closing_periods.stop}"), batch_id
        )

    def follow(
        self, messages: DataFrame, stopwords: StopWords, runner: StreamRun
    ) -> StreamingQuery:
        """Start a query that updates the stories from the post topic."""
        posts = with_valid_millis(
            message_posts(messages, "id_str", "user.id_str", "text", "timestamp_ms")
        )
        texts = posts.selectExpr(
            "msg_offset",
            "id_str",
            "user.id_str AS author",
            "millis",
            "unix_millis(msg_time) AS arrived",
            f"millis div {self._period_ms} AS period",
            "text",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add_batch(
                tokenize_without_links_or_mentions(batch_df, stopwords).drop("text"),
                batch_id,
            )

        return runner.for_each_batch(
            texts.dropna(subset=["id_str", "text"]), process_batch
        )

    def _described(self, events: DataFrame, *extra_columns: str) -> DataFrame:
        period_start = timestamp_millis(col("period") * self._period_ms).alias(
            "period_start"
        )
        event_columns = ("event", "related_story", "n_posts", "n_authors", "keywords")
        return events.select("story_id", period_start, *event_columns, *extra_columns)

    def read_events(self) -> DataFrame:
        """Return one row per story and closed period in which it was active or ended."""
        return self._described(self._events.read())

    def read_posts(self) -> DataFrame:
        """Return ``read_events`` with one row per post; ``id_str`` is null when a story ends."""
        members = self._members.read().select("episode", "id_str").distinct()
        events = self._events.read()
        unmatched_events = shuffle_join(
            events, members.select("episode").distinct(), "episode", "left_anti"
        )
        event_posts = lookup(members, events, "episode").unionByName(
            unmatched_events, allowMissingColumns=True
        )
        return self._described(event_posts, "id_str")
