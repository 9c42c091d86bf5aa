"""JDBC and Parquet stores for named result tables that are overwritten on each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chatterlens.sources.versions import VersionedFolder


class Store(Protocol):
    """A collection of tables, each written as a full overwrite."""

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def read(self, table_name: str, split_by: str | None = None) -> DataFrame:
        """Read the table. To partition a large read, set ``split_by`` to a string column."""


class JdbcStore:
    """A database-backed store. ``options`` are Spark JDBC options, such as user and password.

    At most ``numPartitions`` connections are open at once, and each writes in one transaction.
    """

    DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "5000"}

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._options = {**self.DEFAULT_OPTIONS, **(options or {}), "url": url}

    def replace(self, table_name: str, df: DataFrame) -> None:
        # Repartition explicitly: the JDBC writer's coalesce would also limit upstream parallelism.
        output_df = df.repartition(int(self._options["numPartitions"]))
        output_df.write.save(
            format="jdbc", mode="overwrite", dbtable=table_name, **self._options
        )

    def read(self, table_name: str, split_by: str | None = None) -> DataFrame:
        predicates = self._shares(split_by) if split_by else None
        url = self._options["url"]
        return self.spark.read.jdbc(
            url, table_name, predicates=predicates, properties=self._options
        )

    def _shares(self, column: str) -> list[str]:
        """Build one predicate per connection, partitioning all rows by string length."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        length_expr = f"COALESCE({{fn LENGTH({dialect.quoteIdentifier(column)})}}, 0)"
        num_partitions = int(self._options["numPartitions"])
        return [
            f"{{fn MOD({length_expr}, {num_partitions})}} = {i}"
            for i in range(num_partitions)
        ]


class ParquetStore:
    """A Parquet-backed store. Readers see the previous version until a write completes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folders: dict[str, VersionedFolder] = {}

    def _folder(self, table_name: str) -> VersionedFolder:
        return self._folders.setdefault(
            table_name, VersionedFolder(self.spark, f"{self.path}/{table_name}")
        )

    def replace(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        folder = self._folder(table_name)
        previous_versions = folder.current()
        folder.write(
            df,
            0,
            previous_versions[-1].last + 1 if previous_versions else 0,
            partition_by,
        )
        # Retain the previous version for queries that are still reading it.
        folder.discard_own_versions(keep=previous_versions)

    def read(self, table_name: str, split_by: str | None = None) -> DataFrame:
        folder = self._folder(table_name)
        return folder.read(folder.current())


def open_store(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Store:
    """Return a ``JdbcStore`` for a ``jdbc:`` URI, otherwise a ``ParquetStore``."""
    if uri.startswith("jdbc:"):
        return JdbcStore(spark, uri, options)
    return ParquetStore(spark, uri)
