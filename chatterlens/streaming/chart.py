"""The dashboard's rolling line chart, updated for each message in the count topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.clock import minute_of_day
from chatterlens.operators.arrival import with_arrival_order
from chatterlens.operators.ordering import RunningAggregate, running_overall
from chatterlens.operators.volume import CHART_POINTS, parse_count_messages
from chatterlens.sources.scratch import materialize
from chatterlens.sources.upserts import AppendTable, BatchStateTable
from chatterlens.streaming.runner import StreamRun

# A backlog is partitioned into blocks of this many points, each with its own lookback rows.
BLOCK_POINTS = 10_000

_POINT = ("msg_offset", "window_end", "minute_of_day", "count")


class LiveChart:
    """A rolling chart of the last ``points`` received, with a snapshot logged per message."""

    def __init__(
        self, spark: SparkSession, path: str, points: int = CHART_POINTS
    ) -> None:
        self._points = points
        self._shown = BatchStateTable(spark, f"{path}/shown")
        self._frames = AppendTable(spark, f"{path}/frames")

    def _frames_of(self, indexed_points: DataFrame) -> DataFrame:
        """Build a snapshot per new point. A negative ``place`` marks an earlier batch's point."""
        block_size = max(BLOCK_POINTS, self._points)
        blocks_expr = f"sequence(greatest(place, 0) div {block_size}, (place + {self._points}) div {block_size})"
        window_spec = "PARTITION BY block ORDER BY place"
        point_expr = "'[' || minute_of_day || ',' || count || ']'"
        snapshots = indexed_points.selectExpr(
            "*", f"explode({blocks_expr}) AS block"
        ).selectExpr(
            "*",
            f"collect_list({point_expr}) OVER ({window_spec} ROWS {self._points - 1} PRECEDING) AS shown",
            f"lag(msg_offset, {self._points}) OVER ({window_spec}) AS removed_offset",
        )
        return snapshots.filter(f"place >= block * {block_size}").selectExpr(
            "msg_offset",
            "window_end",
            "size(shown) AS n_points",
            "'[' || array_join(shown, ',') || ']' AS series",
            "removed_offset",
        )

    def _add_batch(self, points: DataFrame, batch_id: int) -> None:
        sort_column = "msg_offset"
        if "msg_partition" in points.columns:
            points = with_arrival_order(points)
            sort_column = "arrival"
        indexed_points = running_overall(
            points, [sort_column], place=RunningAggregate("sum", "1")
        )
        all_points = new_points = materialize(indexed_points.select("place", *_POINT))
        if (previous_points := self._shown.before(batch_id)) is not None:
            all_points = new_points.unionByName(previous_points)
        self._frames.add(self._frames_of(all_points), batch_id)
        shifted_points = all_points.selectExpr(
            f"place - {new_points.count()} AS place", *_POINT
        )
        self._shown.hand_on(
            shifted_points.filter(f"place >= -{self._points}"), batch_id
        )

    def follow(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start a streaming query that updates the chart from the count topic."""
        points = parse_count_messages(messages).withColumn(
            "minute_of_day", minute_of_day("window_end")
        )
        return runner.for_each_batch(
            points.drop("msg_key", "msg_value"), self._add_batch
        )

    def read(self) -> DataFrame:
        """Return the currently displayed points. The most recently received has ``place`` -1."""
        return self._shown.read()

    def read_frames(self) -> DataFrame:
        """Return the ``series`` after each valid message and the offset of any point it evicted."""
        return self._frames.read()
