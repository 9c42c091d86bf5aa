"""Parquet-backed streaming sinks that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from chatterlens.functions.columns import exprs
from chatterlens.sources import files
from chatterlens.sources.sizes import fits_broadcast
from chatterlens.sources.versions import Version, VersionedFolder


class AppendTable:
    """An append-only table. Supports a single writer with a single checkpoint.

    Compaction is tiered: every ``fan_in`` batches are compacted into one folder, every ``fan_in``
    of those into another, and so on. This keeps the folder count and write amplification low.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 16) -> None:
        self._folder = VersionedFolder(spark, path)
        self._fan_in = fan_in

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if the table is new."""
        versions = self._folder.current()
        return versions[-1].last if versions else None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Replaying the latest batch, such as after a restart, is a no-op."""
        versions = self._folder.current()
        if versions and batch_id < versions[-1].last:
            raise ValueError(
                f"{self._folder.path} is at batch {versions[-1].last} but was offered batch "
                f"{batch_id}: it belongs to another checkpoint"
            )
        if not versions or batch_id > versions[-1].last:
            self._compact(versions, batch_id)
            self._write(df, batch_id, batch_id)

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        self._folder.write(df, first_id, last_id)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        return self._folder.read(versions)

    def _compact(self, versions: Sequence[Version], next_batch_id: int) -> None:
        span, to_compact = self._fan_in, []
        while versions and versions[-1].last // span < next_batch_id // span:
            to_compact = [
                v for v in versions if v.first // span == versions[-1].last // span
            ]
            span *= self._fan_in
        if len(to_compact) > 1:
            self._write(
                self._read(to_compact), to_compact[0].first, to_compact[-1].last
            )
            # Retain the input versions until the next compaction for queries still reading them.
            self._folder.discard_own_versions(keep=to_compact)

    def last_changes(self) -> DataFrame:
        """Read the rows written for the batch that was just added."""
        return self._read(self._folder.current()[-1:])

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read(self._folder.current())


class PeriodPartitionedTable(AppendTable):
    """An ``AppendTable`` partitioned by ``period``, a SQL expression such as an hour or day index.

    A batch can read back only the partitions it affects, regardless of their age.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: str
    ) -> None:
        super().__init__(spark, path)
        self._spark = spark
        self._schema = schema
        self._period = period

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        output_df = df.withColumn("filed_under", expr(self._period))
        self._folder.write(
            output_df.hint("rebalance", "filed_under"),
            first_id,
            last_id,
            ["filed_under"],
        )

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        return self._read_folders(version.path for version in versions)

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def in_periods(self, periods: Collection[int]) -> DataFrame:
        """Read the given periods without listing or opening files in other partitions."""
        versions = self._folder.current()
        paths = (
            f"{v.path}/filed_under={period}" for v in versions for period in periods
        )
        return self._read_folders(
            path for path in paths if files.exists(self._spark, path)
        )

    def around(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read the partitions within ``margin`` periods of any row in ``df``."""
        # Safe to collect: there is at most one row per calendar period.
        period_rows = df.selectExpr(self._period).distinct().collect()
        offsets = range(-margin, margin + 1)
        return self.in_periods(
            {row[0] + offset for row in period_rows for offset in offsets}
        )


class BatchStateTable:
    """State carried between micro-batches. Each batch reads the previous state and replaces it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the state before ``batch_id``, even on replay, or None for the first batch."""
        previous_versions = self._folder.last_before(batch_id)
        return self._folder.read(previous_versions) if previous_versions else None

    def hand_on(self, state_df: DataFrame, batch_id: int) -> None:
        """Save this batch's state for the next batch."""
        if all(version.last < batch_id for version in self._folder.current()):
            self._folder.write(state_df, 0, batch_id)
            self._folder.discard_own_versions(keep=self._folder.last_before(batch_id))

    def read(self) -> DataFrame:
        """Read the state saved by the latest batch."""
        return self._folder.read(self._folder.current())


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. The ``keys`` columns must be non-null.

    ``merge`` reduces all rows for a key to one row with the same columns, and must be commutative
    and associative. It is either a function or SQL aggregates such as ``sum(n) AS n``. The cost
    of adding a batch therefore depends only on the size of that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Sequence[str] | Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ) -> None:
        super().__init__(spark, path, fan_in)
        self._keys = list(keys)
        self._merge = merge

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> None:
        super()._write(self._reduce(df), first_id, last_id)

    def _reduce(self, df: DataFrame) -> DataFrame:
        if callable(self._merge):
            return self._merge(df)
        return df.groupBy(*self._keys).agg(*exprs(*self._merge))

    def read(self) -> DataFrame:
        versions = self._folder.current()
        base_df = self._folder.read(versions[:1])
        if len(versions) == 1:
            return base_df
        updates_df = self._folder.read(versions[1:])
        if fits_broadcast(base_df) or not fits_broadcast(updates_df):
            return self._reduce(base_df.unionByName(updates_df))
        # For small updates to a large table, broadcast the keys and shuffle only the affected rows.
        updated_keys = broadcast(updates_df.select(*self._keys))
        merged_df = self._reduce(
            base_df.join(updated_keys, self._keys, "left_semi").unionByName(updates_df)
        )
        return merged_df.unionByName(
            base_df.join(updated_keys, self._keys, "left_anti")
        )
