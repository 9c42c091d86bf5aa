"""Feed job that publishes posts mentioning the tracked keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatterlens.operators.posts import as_messages
from chatterlens.operators.rules import filter_by_track
from chatterlens.sources.stopwords import TRACKED_KEYWORD
from chatterlens.sources.topics import Topic


def publish_tracked_posts(
    posts_df: DataFrame, topic: Topic, track: str = TRACKED_KEYWORD
) -> None:
    """Publish the full record of each post matching ``track`` as an unkeyed JSON message."""
    topic.publish(as_messages(filter_by_track(posts_df, track)))
