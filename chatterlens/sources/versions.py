"""Versioned Parquet storage in which readers see only committed writes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatterlens.sources import files

_VERSION_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")


class Version(NamedTuple):
    """A write covering IDs ``first`` through ``last``. It supersedes versions within that range."""

    first: int
    last: int
    path: str


class VersionedFolder:
    """A folder with one subfolder per write, so a failed write leaves earlier versions intact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written_here: list[files.ManagedFolder] = []
        self._schema: StructType | None = None

    def _listed(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, files.list_visible_names(self.spark, self.path)
        )
        return [
            Version(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        ]

    def current(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        versions: list[Version] = []
        for version in sorted(
            self._listed(), key=lambda version: (-version.last, version.first)
        ):
            is_superseded = versions and version.last >= versions[0].first
            if not is_superseded and self._is_complete(version):
                versions.insert(0, version)
        return versions

    def replaced(self) -> list[Version]:
        """Return the superseded versions. In-progress writes are never included."""
        current = self.current()
        return [
            old
            for old in self._listed()
            if any(
                new != old and new.first <= old.first <= old.last <= new.last
                for new in current
            )
        ]

    def last_before(self, batch_id: int) -> list[Version]:
        """Return the latest committed version ending before ``batch_id``, even if superseded.

        The result is a single-element list, or empty if there is no such version.
        """
        earlier = sorted(
            (v for v in self._listed() if v.last < batch_id), key=lambda v: -v.last
        )
        return list(islice(filter(self._is_complete, earlier), 1))

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")

    def read(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions into one DataFrame."""
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path} yet")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(version.path for version in versions))

    def write(
        self,
        df: DataFrame,
        first_id: int,
        last_id: int,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as a new version."""
        folder = files.ManagedFolder(
            self.spark, self.path, f"{first_id:09d}-{last_id:09d}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder.path, partitionBy=list(partition_by))
        self._written_here.append(folder)
        self._schema = df.schema

    def discard_own_versions(self, keep: Iterable[Version]) -> None:
        """Delete superseded versions written by this instance, except those in ``keep``.

        Versions written by earlier runs are not deleted.
        """
        retained_paths = {version.path for version in (*keep, *self.current())}
        for folder in [f for f in self._written_here if f.path not in retained_paths]:
            folder.remove()
            self._written_here.remove(folder)
