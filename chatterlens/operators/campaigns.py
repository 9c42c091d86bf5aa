"""Detect coordinated campaigns: original posts with the same text from many accounts in minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from chatterlens.functions.clock import MINUTE_MS
from chatterlens.functions.columns import exprs
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.ordering import RunningAggregate, running_by_key
from chatterlens.operators.posts import (
    REPOSTED_ID,
    USER_ID,
    deduplicate_posts,
    with_valid_millis,
    with_computed,
)
from chatterlens.operators.tokens import tokenize_without_links_or_mentions
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

MIN_NORMALIZED_TEXT_TOKENS = 3

_TIME_TEXT_KEY_EXPR = "millis || ' ' || wording AS moment"


def _find_repeated_texts(
    posts: DataFrame, stopwords: StopWords, min_posts: int
) -> DataFrame:
    """Materialize ``wording``, ``user_id`` and ``millis`` of original posts with repeated text."""
    deduplicated = deduplicate_posts(
        with_valid_millis(posts), USER_ID, REPOSTED_ID, "millis", "text"
    )
    originals = tokenize_without_links_or_mentions(
        deduplicated.filter("user_id IS NOT NULL AND reposted_id IS NULL"), stopwords
    )
    tokenized = with_computed(originals, "words", col("tokens"))
    eligible_posts = tokenized.filter(size("words") >= MIN_NORMALIZED_TEXT_TOKENS)
    normalized_text = "array_join(words, ' ') AS wording"
    occurrences = materialize(
        eligible_posts.selectExpr(normalized_text, "user_id", "millis")
    )
    frequent_texts = materialize(
        occurrences.groupBy("wording").count().filter(f"count >= {min_posts}")
    )
    return materialize(lookup(occurrences, frequent_texts, "wording", "left_semi"))


def _find_coordinated_timestamps(
    occurrences: DataFrame, span_ms: int, min_authors: int
) -> DataFrame:
    """Return ``wording`` and ``millis`` of posts in a sliding window with at least ``min_authors``.

    A sweep line over window end times counts distinct authors without enumerating each window's
    posts: add 1 when an author enters the window and subtract 1 when their last post leaves it.
    """
    intervals = occurrences.groupBy(
        "wording", "user_id", expr(f"millis div {span_ms}")
    ).agg(*exprs("min(millis) AS first", f"max(millis) + {span_ms + 1} AS leaves"))
    previous_end = "lag(leaves) OVER (PARTITION BY wording, user_id ORDER BY first)"
    deltas = intervals.selectExpr(
        "*", f"greatest(first, {previous_end}) AS enters"
    ).selectExpr("wording", "stack(2, enters, 1, leaves, -1) AS (millis, change)")
    events = deltas.unionByName(
        occurrences.selectExpr("wording", "millis", "0 AS change")
    )
    agg_exprs = exprs("sum(change) AS change", "any(change = 0) AS has_post")
    net_deltas = materialize(events.groupBy("wording", "millis").agg(*agg_exprs))
    author_counts = running_by_key(
        net_deltas, "wording", "millis", present=RunningAggregate("sum", "change")
    )
    qualifying_time = f"IF(present + change >= {min_authors}, millis, NULL)"
    next_qualifying_time = RunningAggregate("min", qualifying_time, after=True)
    with_next_time = running_by_key(
        materialize(author_counts),
        "wording",
        "millis",
        next_crowded=next_qualifying_time,
    )
    is_coordinated = (
        f"has_post AND nvl({qualifying_time}, next_crowded) <= millis + {span_ms}"
    )
    return materialize(
        with_next_time.filter(is_coordinated).select("wording", "millis")
    )


def coordinated_bursts(
    posts: DataFrame,
    stopwords: StopWords,
    span_ms: int = 10 * MINUTE_MS,
    min_authors: int = 5,
) -> DataFrame:
    """Find bursts in which at least ``min_authors`` accounts post the same text within ``span_ms``.

    Text is normalized to its tokens without links or mentions (``wording``), and reposts are
    excluded. A burst has no maximum length: it lasts while such posts are within ``span_ms`` of
    the previous one.
    """
    occurrences = _find_repeated_texts(posts, stopwords, min_authors)
    timestamps = _find_coordinated_timestamps(occurrences, span_ms, min_authors)
    bucketed = timestamps.selectExpr("*", f"millis div {span_ms} AS block")
    # Posts in one ``span_ms`` block always share a burst, so only the blocks need sorting.
    block_window = "OVER (PARTITION BY wording ORDER BY block)"
    bursts = (
        bucketed.groupBy("wording", "block")
        .agg(*exprs("min(millis) AS first", "max(millis) AS last"))
        .selectExpr("*", f"first - lag(last) {block_window} <= {span_ms} AS goes_on")
        .selectExpr(
            "wording", "block", f"max(IF(goes_on, NULL, first)) {block_window} AS began"
        )
    )
    burst_starts = shuffle_join(bucketed, bursts, ["wording", "block"]).selectExpr(
        _TIME_TEXT_KEY_EXPR, "began"
    )
    burst_posts = lookup(
        occurrences.selectExpr("*", _TIME_TEXT_KEY_EXPR),
        materialize(burst_starts),
        "moment",
    )
    return burst_posts.groupBy(
        "wording", expr("timestamp_millis(began) AS first_time")
    ).agg(
        *exprs(
            "timestamp_millis(max(millis)) AS last_time",
            "count(*) AS n_posts",
            "count(DISTINCT user_id) AS n_authors",
        )
    )
