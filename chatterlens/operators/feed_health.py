"""Health metrics for the post topic: invalid messages, late data and outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window

from chatterlens.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    epoch_millis,
    period_number,
    shift_zone,
)
from chatterlens.functions.columns import exprs
from chatterlens.operators.joins import lookup
from chatterlens.operators.ordering import RunningAggregate, running_overall
from chatterlens.operators.posts import message_posts, with_valid_millis, with_post
from chatterlens.schemas import LIMIT_FIELDS, POST_FIELDS
from chatterlens.sources.scratch import materialize

WATERMARK_DELAYS = (0, 60, 600, 3600, 21600)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``post`` and a ``status``: ``ok`` or the first validation failure."""
    parsed = with_post(messages, {**POST_FIELDS, "delete": "string", "limit": "string"})
    status_expr = """CASE
        WHEN nvl(length(msg_value), 0) = 0 THEN 'empty'
        WHEN post IS NULL THEN 'malformed'
        WHEN nvl(post.delete, post.limit) IS NOT NULL THEN 'notice'
        WHEN nvl(post.id_str, '') = '' THEN 'no_id'
        WHEN millis IS NULL THEN 'no_time'
        WHEN post.text IS NULL THEN 'no_text'
        ELSE 'ok'
    END AS status"""
    return parsed.withColumn("millis", epoch_millis("post.timestamp_ms")).select(
        *messages.columns,
        expr(status_expr),
        col("post").dropFields("delete", "limit").alias("post"),
    )


def late_data_losses(
    messages: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Report the worst-case loss from per-minute counts for each watermark delay, in seconds.

    In the worst case every message is its own micro-batch, so the watermark tracks the maximum
    event time over all earlier offsets.
    """
    event_times = with_valid_millis(message_posts(messages, "timestamp_ms"))
    event_seconds = materialize(
        event_times.selectExpr("msg_offset", "millis div 1000 AS second")
    )
    with_running_max = running_overall(
        event_seconds, ["msg_offset"], newest=RunningAggregate("max", "second")
    )
    window_counts = with_running_max.groupBy(expr("second div 60")).agg(
        expr("count(*) AS n"),
        *exprs(
            *(
                f"count_if(second div 60 * 60 + 60 <= newest - {d}) AS lost_{d}"
                for d in delays
            )
        ),
    )
    summary_exprs = (
        f"""struct({delay} AS delay_seconds, nvl(sum(n), 0) AS n_messages,
        nvl(sum(lost_{delay}), 0) AS n_lost, count_if(lost_{delay} > 0) AS n_windows_short)"""
        for delay in delays
    )
    return window_counts.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def find_outages(messages: DataFrame, min_gap_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Find arrival gaps of at least ``min_gap_ms`` and count the posts delayed by each.

    A post is delayed if it was created during the gap and arrived after it. A gap cannot fit
    inside a time bucket of ``min_gap_ms``, so only each bucket's first and last arrivals are
    sorted. Posts are then joined only to the gaps that overlap their creation hour.
    """
    gap_us = min_gap_ms * 1000
    hour_us = HOUR_MS * 1000
    buckets = (
        messages.selectExpr("unix_micros(msg_time) AS arrived")
        .groupBy(expr(f"arrived - pmod(arrived, {gap_us}) AS slot"))
        .agg(*exprs("min(arrived) AS until", "max(arrived) AS last"))
    )
    gaps = running_overall(buckets, ["slot"], since=RunningAggregate("max", "last"))
    hours_expr = f"explode(sequence(since div {hour_us}, until div {hour_us})) AS hour"
    outages_by_hour = materialize(
        gaps.filter(f"until - since >= {gap_us}").selectExpr(
            "since", "until", hours_expr
        )
    )
    post_times = with_valid_millis(message_posts(messages, "timestamp_ms")).selectExpr(
        "msg_offset",
        "unix_micros(msg_time) AS arrived",
        "millis * 1000 AS written",
        f"millis div {HOUR_MS} AS hour",
    )
    delayed_posts = lookup(post_times, outages_by_hour, "hour").filter(
        "since < written AND written < until AND until <= arrived"
    )
    return (
        delayed_posts.selectExpr("since", "until", "1 AS n")
        .unionByName(outages_by_hour.selectExpr("since", "until", "0 AS n"))
        .groupBy("since", "until")
        .agg(expr("sum(n) AS n_delayed"))
        .selectExpr(
            "timestamp_micros(since) AS silent_from",
            "timestamp_micros(until) AS silent_until",
            "(until - since) / 1000000 AS gap_seconds",
            "n_delayed",
        )
    )


def arrival_delays(messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate percentiles of creation-to-arrival delay for each arrival hour.

    Each percentile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delays = with_valid_millis(message_posts(messages, "timestamp_ms")).select(
        window("msg_time", "1 hour")["start"].alias("hour_start"),
        expr("unix_millis(msg_time) - millis AS delay"),
    )
    hourly_stats = delays.groupBy("hour_start").agg(
        *exprs(
            "count(*) AS n_messages",
            f"percentile_approx(delay, array(0.5, 0.95, 0.99), {accuracy}) AS p",
            "max(delay) AS max_ms",
        )
    )
    return hourly_stats.selectExpr(
        "hour_start",
        "n_messages",
        "p[0] AS p50_ms",
        "p[1] AS p95_ms",
        "p[2] AS p99_ms",
        "max_ms",
    )


def corrected_counts(messages: DataFrame) -> DataFrame:
    """Return per-minute counts of ``delivered`` and ``withheld`` posts, and their sum.

    Limit notices carry a cumulative total, so each contributes its delta from the previous one.
    A decrease means the feed reconnected and the counter reset to zero. The first notice only
    sets the baseline.
    """
    parsed = with_post(messages, {"timestamp_ms": "string", **LIMIT_FIELDS}).select(
        period_number(epoch_millis("post.timestamp_ms"), MINUTE_MS).alias("minute"),
        epoch_millis("post.limit.timestamp_ms").alias("at"),
        # Totals follow the same validation rule as timestamps: 1 to 13 digits.
        epoch_millis("post.limit.track").alias("total"),
    )
    message_counts = materialize(parsed.groupBy("minute", "at", "total").count())
    notices = message_counts.select("at", "total").dropna().distinct()
    with_previous = running_overall(
        notices, ["at", "total"], before=RunningAggregate("max", "struct(at, total)")
    )
    delta_expr = (
        "nvl(IF(total < before.total, total, total - before.total), 0) AS withheld"
    )
    withheld_counts = with_previous.selectExpr(
        f"at div {MINUTE_MS} AS minute", "0L AS delivered", delta_expr
    )
    delivered_counts = message_counts.selectExpr(
        "minute", "count AS delivered", "0L AS withheld"
    ).dropna()
    sum_exprs = exprs("sum(delivered) AS delivered", "sum(withheld) AS withheld")
    minute_counts = (
        delivered_counts.unionByName(withheld_counts).groupBy("minute").agg(*sum_exprs)
    )
    return minute_counts.select(
        shift_zone(expr("timestamp_seconds(minute * 60)")).alias("window_start"),
        shift_zone(expr("timestamp_seconds(minute * 60 + 60)")).alias("window_end"),
        "delivered",
        "withheld",
        expr("delivered + withheld AS corrected"),
    )
