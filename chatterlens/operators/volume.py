"""Mention volume over time: windowed counts, chart data and volume reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, expr, inline, window

from chatterlens.functions.clock import (
    DASHBOARD_OFFSET_MS,
    HOUR_MS,
    MINUTE_MS,
    minute_of_day,
    shift_zone,
)
from chatterlens.functions.columns import exprs
from chatterlens.functions.moments import population_sd, scaled_variance, wide
from chatterlens.functions.payloads import decode_count
from chatterlens.operators.arrival import with_arrival_order
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.posts import USER_ID, with_valid_day, with_valid_millis
from chatterlens.operators.rules import match_rules
from chatterlens.operators.tokens import pair_occurrences, tokenize
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

CHART_POINTS = 20
_MINUTES_PER_DAY = 1440


def offset_tumbling_window(
    minutes: int, offset_ms: int = DASHBOARD_OFFSET_MS
) -> Column:
    """Return a tumbling window over ``event_time``, aligned to the UTC offset ``offset_ms``.

    The offset is applied only to the window bounds, after aggregation. Shifting event times first
    could move them before the epoch, and a streaming query would drop those rows as late data.
    """
    start_ms = -offset_ms % (minutes * MINUTE_MS)
    return window(
        "event_time", f"{minutes} minutes", startTime=f"{start_ms} milliseconds"
    )


def count_by_window(
    windowed: DataFrame, offset_ms: int = DASHBOARD_OFFSET_MS
) -> DataFrame:
    """Count rows per ``window``, shifting ``window_start`` and ``window_end`` by ``offset_ms``."""
    return (
        windowed.groupBy("window")
        .count()
        .select(
            shift_zone("window.start", offset_ms).alias("window_start"),
            shift_zone("window.end", offset_ms).alias("window_end"),
            "count",
        )
    )


def mention_counts(
    events: DataFrame, minutes: int = 1, offset_ms: int = DASHBOARD_OFFSET_MS
) -> DataFrame:
    """Count rows per ``event_time`` window (batch or streaming). Empty windows are omitted."""
    return count_by_window(
        events.select(offset_tumbling_window(minutes, offset_ms)), offset_ms
    )


def parse_count_messages(messages: DataFrame) -> DataFrame:
    """Parse count topic messages (batch or streaming), dropping any without a window or count."""
    points = messages.select("*", inline(array(decode_count("msg_value"))))
    return points.dropna(subset=["window_start", "window_end", "count"])


def latest_points(
    points: DataFrame, by_window: bool = False, n: int = CHART_POINTS
) -> DataFrame:
    """Return the latest ``n`` chart points, with ``position`` and the window end's minute of day.

    Points are ordered by arrival, or by ``window_end`` if ``by_window`` is set.
    """
    sort_col = "window_end" if by_window else "msg_offset"
    if not by_window and "msg_partition" in points.columns:
        candidates = top_rows(points, [desc("msg_offset")], n, ["msg_partition"]).drop(
            "rank"
        )
        points = with_arrival_order(candidates)
        sort_col = "arrival"
    latest = top_rows(
        points.orderBy(desc(sort_col)).limit(n), [sort_col], n, rank="position"
    )
    return latest.withColumn("minute_of_day", minute_of_day("window_end"))


def minute_series(
    posts: DataFrame,
    baseline_minutes: int = 60,
    min_count: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Return per-minute post counts with a trailing baseline and a spike flag.

    The series covers every minute of each day that has posts. A spike has at least ``min_count``
    posts and is more than ``z_threshold`` standard deviations above the baseline mean. Each day's
    partition includes its own lookback period, so days are computed independently.
    """
    counts = (
        with_valid_millis(posts)
        .groupBy(expr(f"millis div {MINUTE_MS} AS minute"))
        .count()
    )
    days = counts.selectExpr(
        f"minute - minute % {_MINUTES_PER_DAY} AS midnight"
    ).distinct()
    minute_range = (
        f"sequence(midnight - {baseline_minutes}, midnight + {_MINUTES_PER_DAY - 1})"
    )
    grid = days.selectExpr("midnight", f"explode({minute_range}) AS minute")
    baseline_window = f"""OVER (PARTITION BY midnight ORDER BY minute
        ROWS BETWEEN {baseline_minutes} PRECEDING AND 1 PRECEDING)"""
    series = (
        shuffle_join(grid, counts, "minute", "left")
        .fillna(0, "count")
        .selectExpr(
            "*",
            f"sum(count) {baseline_window} AS total",
            f"sum({wide('count')} * count) {baseline_window} AS squares",
        )
        .filter("minute >= midnight")
    )
    moments = (str(baseline_minutes), "total", "squares")
    excess = f"(count * {baseline_minutes} - total)"
    is_outlier = (
        f"{wide(excess)} * abs{excess} > {z_threshold**2} * {scaled_variance(*moments)}"
    )
    return series.select(
        expr("timestamp_seconds(minute * 60) AS minute_start"),
        "count",
        expr(f"total / {baseline_minutes} AS baseline_mean"),
        population_sd(*moments).alias("baseline_sd"),
        expr(f"count >= {min_count} AND {is_outlier} AS is_spike"),
    )


def volume_rollup(posts: DataFrame) -> DataFrame:
    """Count rows, reposts, replies, and distinct posts and authors by UTC hour, day and overall.

    A post or author is counted only in the first hour it appears within a period. This makes
    distinct counts additive and avoids duplicating the posts for each grain.
    """
    hourly_activity = (
        with_valid_millis(posts)
        .selectExpr(
            f"millis div {HOUR_MS} AS hour",
            "retweeted_status.id_str IS NOT NULL AS is_repost",
            "in_reply_to_status_id_str IS NOT NULL AS is_reply",
            "stack(2, true, id_str, false, user.id_str) AS (is_post, id)",
        )
        .groupBy("is_post", "id", "hour")
        .agg(
            *exprs(
                "count_if(is_post) AS n_rows",
                "count_if(is_post AND is_repost) AS n_reposts",
                "count_if(is_post AND is_reply) AS n_replies",
            )
        )
        .selectExpr(
            "*", "lag(hour) OVER (PARTITION BY is_post, id ORDER BY hour) AS last_seen"
        )
    )
    by_grain = hourly_activity.selectExpr(
        "*",
        """stack(3,
            'hour', hour, true,
            'day', hour - hour % 24, last_seen div 24 IS DISTINCT FROM hour div 24,
            'all', 0L, last_seen IS NULL
        ) AS (grain, start, is_new)""",
    )
    totals = by_grain.groupBy("grain", "start").agg(
        *exprs(
            "sum(n_rows) AS n_rows",
            "sum(n_reposts) AS n_reposts",
            "sum(n_replies) AS n_replies",
            "count(id) FILTER (WHERE is_new AND is_post) AS n_posts",
            "count(id) FILTER (WHERE is_new AND NOT is_post) AS n_authors",
        )
    )
    day = "string(date_from_unix_date(int(start div 24)))"
    period = f"""CASE grain WHEN 'hour' THEN format_string('%sT%02d', {day}, start % 24)
        WHEN 'day' THEN {day} ELSE 'all' END AS period"""
    return totals.selectExpr("grain", period, *totals.columns[2:])


def rule_shares(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's post count, author count and share of matched posts per day.

    Days on which no rule matches are omitted.
    """
    texts = with_valid_day(posts).selectExpr("day", USER_ID, "text")
    # Rows with the same day, author and text match the same rules, so they are counted together.
    matches = materialize(
        match_rules(texts, rules)
        .groupBy("day", "user_id", expr("unhex(sha2(text, 256)) AS digest"))
        .agg(*exprs("collect_set(rule_id) AS rule_ids", "count(*) AS matches"))
        .selectExpr(
            "day", "user_id", "rule_ids", "matches div size(rule_ids) AS copies"
        )
    )
    rule_counts = (
        matches.selectExpr("*", "explode(rule_ids) AS rule_id")
        .groupBy("rule_id", "day")
        .agg(*exprs("sum(copies) AS n_posts", "count(DISTINCT user_id) AS n_authors"))
    )
    daily_totals = matches.groupBy("day").agg(expr("sum(copies) AS matched"))
    # The array size is bounded by the number of days. Exploding it gives one row per rule and day.
    calendar = daily_totals.selectExpr("collect_list(struct(day, matched))").scalar()
    grid = rules.select("rule_id", calendar.alias("days")).selectExpr(
        "rule_id", "inline(days)"
    )
    prev_day_window = """OVER (PARTITION BY rule_id ORDER BY day
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        shuffle_join(grid, rule_counts, ["rule_id", "day"], "left")
        .fillna(0, ["n_posts", "n_authors"])
        .selectExpr(
            "day",
            "rule_id",
            "n_posts",
            "n_authors",
            "n_posts / matched AS share",
            f"n_posts - sum(n_posts) {prev_day_window} AS post_change",
        )
    )


def top_spike_pairs(
    posts: DataFrame, stopwords: StopWords, baseline_minutes: int = 60, k: int = 3
) -> DataFrame:
    """Return the top ``k`` trending adjacent pairs for each spike in ``minute_series``.

    A pair must occur at least twice in the spike minute. Pairs are ranked by how far ``count``
    exceeds ``usual``, their mean count over the baseline window. Only posts in a spike minute or
    its baseline window are tokenized.
    """
    series = minute_series(posts, baseline_minutes).filter("is_spike")
    spikes = materialize(
        series.selectExpr(
            "unix_seconds(minute_start) div 60 AS minute", "count AS n_posts"
        )
    )
    lookback = f"explode(sequence(minute - {baseline_minutes}, minute)) AS minute"
    relevant_minutes = materialize(spikes.selectExpr(lookback).distinct())
    texts = with_valid_millis(posts).selectExpr(
        f"millis div {MINUTE_MS} AS minute", "millis", "text"
    )
    tokenized = tokenize(
        lookup(texts, relevant_minutes, "minute", "left_semi"), stopwords
    )
    baseline_window = f"""OVER (PARTITION BY phrases ORDER BY minute
        RANGE BETWEEN {baseline_minutes} PRECEDING AND 1 PRECEDING)"""
    trending = (
        pair_occurrences(tokenized, max_distance=1)
        .groupBy("phrases", "minute")
        .count()
        .selectExpr("*", f"nvl(sum(count) {baseline_window}, 0) AS earlier")
        .selectExpr("*", f"count * {baseline_minutes} - earlier AS excess")
        .filter("count >= 2 AND excess > 0")
    )
    top = top_rows(
        lookup(trending, spikes, "minute"), [desc("excess"), "phrases"], k, ["minute"]
    )
    return top.selectExpr(
        "timestamp_seconds(minute * 60) AS minute_start",
        "n_posts",
        "rank",
        "phrases",
        "count",
        f"earlier / {baseline_minutes} AS usual",
    )
