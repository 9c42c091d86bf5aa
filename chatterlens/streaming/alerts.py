"""Streaming message counts and spike alerts for each keyword rule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatterlens.operators.posts import message_posts, with_valid_millis
from chatterlens.operators.rules import match_rules
from chatterlens.streaming.runner import StreamRun

RULE_COUNT_SCHEMA = (
    "rule_id bigint, window_start timestamp, window_end timestamp, count bigint"
)
ALERT_SCHEMA = "rule_id bigint, window_start timestamp, count bigint, baseline double"


@dataclass(frozen=True)
class SpikePolicy:
    """Alert thresholds for windows of length ``minutes``.

    A window triggers an alert if its post count is at least ``min_count`` and at least ``factor``
    times the mean of the preceding ``baseline_windows``. After an alert, the rule has a cooldown
    of ``quiet_windows`` windows.
    """

    minutes: int = 5
    min_count: int = 5
    factor: int = 3
    baseline_windows: int = 12
    quiet_windows: int = 5


def rule_counts(
    messages: DataFrame,
    rules: DataFrame,
    window_minutes: int = 5,
    slide_minutes: int = 1,
    watermark_delay: str = "10 minutes",
) -> DataFrame:
    """Count matching messages per rule over sliding event-time windows."""
    posts = with_valid_millis(message_posts(messages, "text", "timestamp_ms"))
    return (
        match_rules(posts.selectExpr("timestamp_millis(millis) AS time", "text"), rules)
        .select("rule_id", "time")
        .withWatermark("time", watermark_delay)
        .groupBy(
            "rule_id",
            window("time", f"{window_minutes} minutes", f"{slide_minutes} minutes"),
        )
        .count()
        .selectExpr(
            "rule_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "count",
        )
    )


def detect_spikes(counts: DataFrame, policy: SpikePolicy) -> DataFrame:
    """Return spike alerts from a stream of ``rule_counts`` over finalized tumbling windows.

    The cooldown depends on earlier alerts, so each rule's windows are processed in order.
    Per-rule state holds only recent counts and the last alert; posts are aggregated upstream.
    """
    window_minutes, min_count, factor, baseline_windows, cooldown_windows = astuple(
        policy
    )

    def detect_rule_spikes(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slots, slot_counts, last_alert_slot = (
            state.get if state.exists else ([], [], None)
        )
        recent_counts = dict(zip(slots, slot_counts))
        windows = pd.concat(pdf_iter).sort_values("slot")
        alerts = []
        for slot, count in zip(windows["slot"].tolist(), windows["count"].tolist()):
            recent_counts = {
                s: n for s, n in recent_counts.items() if s >= slot - baseline_windows
            }
            baseline_total = sum(recent_counts.values())
            is_spike = (
                count >= min_count
                and count * baseline_windows >= factor * baseline_total
            )
            if is_spike and (
                last_alert_slot is None or slot - last_alert_slot > cooldown_windows
            ):
                alerts.append((key[0], slot, count, baseline_total / baseline_windows))
                last_alert_slot = slot
            recent_counts[slot] = count
        state.update(
            (list(recent_counts), list(recent_counts.values()), last_alert_slot)
        )
        if alerts:
            yield pd.DataFrame(alerts, columns=["rule_id", "slot", "count", "baseline"])

    slot_expr = f"unix_seconds(window_start) div {window_minutes * 60} AS slot"
    counts_by_rule = counts.selectExpr("rule_id", slot_expr, "count").groupBy("rule_id")
    alerts_df = counts_by_rule.applyInPandasWithState(
        detect_rule_spikes,
        outputStructType="rule_id bigint, slot bigint, count bigint, baseline double",
        stateStructType="slots array<bigint>, counts array<bigint>, last_alert bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    window_start_expr = (
        f"timestamp_seconds(slot * {window_minutes * 60}) AS window_start"
    )
    return alerts_df.selectExpr("rule_id", window_start_expr, "count", "baseline")


def write_alerts(
    messages: DataFrame,
    rules: DataFrame,
    path: str,
    runner: StreamRun,
    policy: SpikePolicy = SpikePolicy(),
) -> list[StreamingQuery]:
    """Append alerts to a table under ``path`` using two streaming queries, and return both.

    The first writes each rule's finalized window counts and the second detects spikes in them.
    If ``runner`` has no trigger interval, the first query finishes before the second starts.
    """
    spark = messages.sparkSession
    counts = rule_counts(messages, rules, policy.minutes, policy.minutes)
    counts_query = runner.stage("counts").to_files(counts, f"{path}/counts")
    if runner.every is None:
        counts_query.awaitTermination()
    final_counts = spark.readStream.schema(RULE_COUNT_SCHEMA).parquet(f"{path}/counts")
    return [
        counts_query,
        runner.stage("alerts").to_files(
            detect_spikes(final_counts, policy), f"{path}/alerts"
        ),
    ]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by ``write_alerts``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{path}/alerts")
