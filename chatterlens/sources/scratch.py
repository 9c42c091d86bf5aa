"""Scratch tables for intermediate results, written to shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from chatterlens.session import temporary_settings
from chatterlens.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = ManagedFolder(spark, f"file://{tempfile.gettempdir()}", "chatterlens")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def _get_app_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    shared_path = get_shared_folder(spark)
    if (app_id, shared_path) not in _app_folders:
        folder = ManagedFolder(spark, shared_path.rstrip("/"), "chatterlens")
        folder.remove_at_exit()
        _app_folders[app_id, shared_path] = folder.path
    return _app_folders[app_id, shared_path]


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique folder under the application's scratch folder, which is deleted on exit."""
    return ManagedFolder(spark, _scope_folder.get() or _get_app_folder(spark), prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new ``scratch_folder``."""
    return scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block when it exits."""
    folder = scratch_folder(spark, "scope")
    reset_token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(reset_token)
        folder.remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual data
    size instead of an estimate.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, "table"))


def materialize_with_row_id(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Materialize ``df`` with a unique row ID that distinguishes duplicates and is retry-safe."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate files.

    Scratch tables are deleted at the end. Shuffle files are deleted as soon as their query
    finishes, instead of waiting for garbage collection.
    """
    path = scratch_path(spark, "table")
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read(build(), path)


def materialize_all_with_cleanup(
    spark: SparkSession, build: Callable[[], list[DataFrame]]
) -> list[DataFrame]:
    """Materialize each DataFrame from ``build`` and delete the intermediate scratch tables."""
    path = scratch_path(spark, "tables")
    with scratch_scope(spark):
        return [_write_and_read(df, f"{path}/{i}") for i, df in enumerate(build())]


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self, df: DataFrame) -> None:
        self._folder = scratch_folder(df.sparkSession, "loop")
        self.rows = _write_and_read(df, self._folder.path)

    def advance(self, df: DataFrame) -> None:
        """Write the next version, invalidating DataFrames derived from the previous one."""
        previous_folder, self._folder = self._folder, scratch_folder(
            df.sparkSession, "loop"
        )
        self.rows = _write_and_read(df, self._folder.path)
        previous_folder.remove()
