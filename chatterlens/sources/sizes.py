"""On-disk table sizes, used to choose an execution strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

BROADCAST_BYTES = 8 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, based on Spark's file listing.

    Unlike the optimizer's estimate for the DataFrame, this is not scaled by heuristics. A source
    of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast.

    Any transformations applied since the table was read must not have increased its size.
    """
    return input_bytes(table) <= BROADCAST_BYTES
