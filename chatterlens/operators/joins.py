"""Skew-aware joins for data in which one word, post or account dominates the join key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import materialize
from chatterlens.sources.sizes import fits_broadcast

ROWS_PER_SALT = 10_000
# Streaming keys cannot be counted, so salt each one as if it held a third of the rows.
MIN_STREAM_SALTS = 32
# Keys beyond this limit each hold under 1 / MAX_HOT_KEYS of the rows and are not salted.
MAX_HOT_KEYS = 100_000

_SALTS_PER_PARTITION = 32
_COSTLY_STEP = re.compile(
    r"(?m)^[ :+-]*(Join|Aggregate|Window|\w*(Arrow|Pandas|Python))|from_json"
)


def _is_expensive_to_compute(rows: DataFrame) -> bool:
    """Return whether the query plan involves a shuffle, Python execution or JSON parsing."""
    return bool(
        _COSTLY_STEP.search(rows._jdf.queryExecution().optimizedPlan().toString())
    )


class KeyedRows:
    """A DataFrame prepared for repeated skew-aware joins on ``key``; see ``lookup``.

    As a context manager, it shuffles and sorts the salted rows once and caches them until exit.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows = rows
        self._key = key
        self._stream_salts = max(
            MIN_STREAM_SALTS, shuffle_partitions(rows.sparkSession) // 3
        )
        self._reused = False
        self._cached: DataFrame | None = None

    def __enter__(self) -> KeyedRows:
        self._reused = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join with a stored or materialized table."""
        if fits_broadcast(table):
            return self._rows.join(broadcast(table), self._key, how)
        return self.salted_join(table, how)

    def salted_join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted sort-merge join, which does not need the size of ``table``."""
        all_salts = expr("explode(sequence(0, _salts - 1))")
        replicated_table = self._with_salt(table, all_salts).hint("merge")
        return self._salted.join(replicated_table, [self._key, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _settled(self) -> DataFrame:
        """The input rows, materialized if expensive to compute because salting reads them twice."""
        skip_materialize = self._rows.isStreaming or not _is_expensive_to_compute(
            self._rows
        )
        return self._rows if skip_materialize else materialize(self._rows)

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Hashes of the most frequent keys, with the number of ``_salts`` each needs."""
        max_salts = _SALTS_PER_PARTITION * shuffle_partitions(self._rows.sparkSession)
        salt_count_expr = expr(
            f"least(count(*) div {ROWS_PER_SALT} + 1, {max_salts}) AS _salts"
        )
        salt_counts = self._settled.groupBy(xxhash64(self._key).alias("_hash")).agg(
            salt_count_expr
        )
        return materialize(
            salt_counts.where("_salts > 1").orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._rows.isStreaming:
            with_salt_counts = df.withColumn("_salts", lit(self._stream_salts))
        else:
            hashed = df.withColumn("_hash", xxhash64(self._key))
            with_salt_counts = hashed.join(
                broadcast(self._hot_keys), "_hash", "left"
            ).fillna(1, "_salts")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    @cached_property
    def _salted(self) -> DataFrame:
        row_hash = F.hash(spark_partition_id(), *self._rows.columns)
        salted = self._with_salt(self._settled, pmod(row_hash, "_salts"))
        if not self._reused:
            return salted
        join_keys = [self._key, "_salt"]
        partitioned = salted.repartition(
            shuffle_partitions(salted.sparkSession), *join_keys
        )
        self._cached = partitioned.sortWithinPartitions(*join_keys).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        return self._cached


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    ``table`` is sized from its files, so it must be stored or materialized and may only have been
    reduced since. A small table is broadcast. Otherwise, hot keys in ``rows`` are salted in
    proportion to their row counts, and the matching table rows are replicated for each salt.
    The salt hashes the row and its partition ID, so it spreads even duplicate rows and is stable
    across task retries. Expensive inputs are materialized first, so chained lookups compute each
    step once.
    """
    return KeyedRows(rows, key).join(table, how)


def even_lookup(
    rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup``, but skip key counting and salting for rows without skew."""
    return rows.join(
        table.hint("broadcast" if fits_broadcast(table) else "merge"), key, how
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both scale with the input and have no hot keys.

    Spark's size estimates ignore ``explode``, so without the hint it could broadcast a huge table.
    """
    return left.join(right.hint("merge"), on, how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow and fast to analyse with many inputs.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_with_index(dfs: Sequence[DataFrame], name: str, start: int = 0) -> DataFrame:
    """Union DataFrames, adding a column ``name`` with the index of each row's source DataFrame."""
    return union_all(
        [df.withColumn(name, lit(index)) for index, df in enumerate(dfs, start)]
    )
