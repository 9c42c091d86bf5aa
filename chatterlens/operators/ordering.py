"""Ranks, running totals and percentiles that never sort a whole table or key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from chatterlens.functions.clock import MINUTE_MS, period_number
from chatterlens.functions.columns import ColumnOrName, exprs
from chatterlens.operators.joins import shuffle_join
from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import materialize

# Distinct millisecond values are sorted in blocks of this duration. This caps a block at 600,000
# rows per key, with about 53,000 blocks per key per year.
BLOCK_MS = 10 * MINUTE_MS

_COMBINE_TEMPLATES = {
    "sum": "nvl({}, 0) + nvl({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression ``value`` over each row's preceding or following rows.

    The current row is excluded. For an empty frame, ``sum`` is 0 and ``min`` and ``max`` are null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    after: bool = False


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    per: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, ranked from 1.

    Spark keeps only the top ``k`` rows per group in each task before shuffling.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn(rank, row_number).filter(f"`{rank}` <= {k}")
    return df.orderBy(*order_by).limit(k).withColumn(rank, row_number)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_other_blocks(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding or following blocks for each key and ``_block``."""
    block_totals = df.groupBy(*keys, "_block").agg(
        *exprs(
            *(
                f"{spec.function}({spec.value}) AS {name}"
                for name, spec in aggregates.items()
            )
        )
    )
    cross_block_exprs = (
        expr(f"{spec.function}({name})")
        .over(
            _preceding_rows_window(keys, [desc("_block") if spec.after else "_block"])
        )
        .alias(f"_carried_{name}")
        for name, spec in aggregates.items()
    )
    return block_totals.select(*keys, "_block", *cross_block_exprs)


def _combine_block_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    windows: Mapping[bool, WindowSpec],
) -> DataFrame:
    """Combine the aggregates from other blocks with the running aggregates within each block."""
    within_block_exprs = {
        name: expr(f"{spec.function}({spec.value})").over(windows[spec.after])
        for name, spec in aggregates.items()
    }
    combined_exprs = {
        name: expr(_COMBINE_TEMPLATES[spec.function].format(name, f"_carried_{name}"))
        for name, spec in aggregates.items()
    }
    temp_cols = [f"_carried_{name}" for name in aggregates]
    return (
        df.withColumns(within_block_exprs)
        .withColumns(combined_exprs)
        .drop("_block", *temp_cols)
    )


def running_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned into one block per shuffle partition, and only the block totals are
    broadcast. The blocks are materialized because recomputing them could change the boundaries.
    """
    range_partitioned = df.repartitionByRange(*order_by)
    with_block_id = materialize(
        range_partitioned.withColumn("_block", spark_partition_id())
    )
    # Hash partitioning so few blocks would give some tasks several and others none.
    partitioned = with_block_id.repartitionById(
        shuffle_partitions(df.sparkSession), "_block"
    )
    joined = partitioned.join(
        broadcast(_aggregate_other_blocks(with_block_id, [], aggregates)), "_block"
    )
    return _combine_block_aggregates(
        joined, aggregates, {False: _preceding_rows_window(["_block"], order_by)}
    )


def running_by_key(
    df: DataFrame, key: str, millis_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding or following rows with the same key.

    ``df`` must have one row per non-null ``key`` and ``millis_col``. Blocks are sorted separately
    and only their totals are sorted across the key, so a hot key is spread over multiple tasks.
    """
    with_block_id = df.withColumn("_block", period_number(millis_col, BLOCK_MS))
    block_keys = [key, "_block"]
    joined = shuffle_join(
        with_block_id,
        _aggregate_other_blocks(with_block_id, [key], aggregates),
        block_keys,
    )
    windows = {
        False: _preceding_rows_window(block_keys, [millis_col]),
        True: _preceding_rows_window(block_keys, [desc(millis_col)]),
    }
    return _combine_block_aggregates(joined, aggregates, windows)


def exact_percentiles(
    df: DataFrame, key: str, millis_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``n``, ``mean`` and exact ``percentiles`` (in columns such as ``p50``) per key.

    Uses the nearest-rank method: ``p50`` is the value at rank ``ceil(0.5 * n)`` in ascending
    order, ``p0`` is the minimum and ``p100`` is the maximum.
    """
    value_counts = materialize(
        df.groupBy(key, millis_col).agg(expr("count(*) AS copies"))
    )
    cumulative_counts = running_by_key(
        value_counts,
        key,
        millis_col,
        below=RunningAggregate("sum", "copies"),
        above=RunningAggregate("sum", "copies", True),
    )
    rank_condition = "100 * (below + copies) >= {} * (below + copies + above)"
    return cumulative_counts.groupBy(key).agg(
        *exprs(
            "sum(copies) AS n",
            f"sum(double({millis_col}) * copies) / sum(copies) AS mean",
            *(
                f"min({millis_col}) FILTER (WHERE {rank_condition.format(p)}) AS p{p}"
                for p in percentiles
            ),
        )
    )
