"""Message arrival ordering.

Offsets order messages within a topic partition. Ordering across partitions relies on ``msg_time``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from chatterlens.operators.ordering import top_rows

POSITION_COLUMNS = ("msg_partition", "msg_offset", "msg_time")


def with_partition(messages: DataFrame) -> DataFrame:
    """Add ``msg_partition`` if it is missing, defaulting to 0 for a single-partition topic."""
    if "msg_partition" in messages.columns:
        return messages
    return messages.withColumn("msg_partition", lit(0))


def newest(
    messages: DataFrame,
    per: Sequence[str],
    outranking: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return each group's latest message, by offset within partitions and by time across them.

    ``outranking`` columns take precedence over arrival order, and ``ties`` columns break ties
    between equal offsets. Both sort descending.
    """
    partition_order = [desc(name) for name in (*outranking, "msg_offset", *ties)]
    global_order = [desc(name) for name in (*outranking, "msg_time", "msg_partition")]
    latest_per_partition = top_rows(
        messages, partition_order, 1, [*per, "msg_partition"]
    )
    return top_rows(latest_per_partition, global_order, 1, per).drop("rank")


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add an ``arrival`` sort key that merges partitions by time, preserving their offset order.

    Each topic partition is sorted by a single task, so use this only on small sets of messages.
    """
    running_max_time = (
        "max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS reached"
    )
    arrival = expr(f"struct({running_max_time}, msg_partition, msg_offset)")
    return with_partition(messages).withColumn("arrival", arrival)
