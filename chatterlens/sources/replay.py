"""Replay recorded tables in the jobs' input formats: text files and topics.

Rows are written unchanged. Use this to reprocess a recorded period,
either for a backfill or to test a change.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, unix_millis, xxhash64

from chatterlens.functions.clock import HOUR_MS
from chatterlens.sources import files
from chatterlens.sources.scratch import scratch_folder, scratch_path
from chatterlens.sources.topics import FolderTopic


def write_scratch_stopwords(lines: DataFrame) -> str:
    """Write the stop word list to scratch storage as text and return its path."""
    path = scratch_path(lines.sparkSession, "stopwords")
    lines.select("line").write.text(path)
    return path


def write_scratch_archive(lines: DataFrame, keep_order: bool = False) -> str:
    """Write lines to a new archive in scratch storage and return its path.

    Files are written in parts, so even a very large one is split across tasks. Preserving
    ``line_no`` order requires a sort, which only runs when ``keep_order`` is set.
    """
    path = scratch_path(lines.sparkSession, "archive")
    append_to_archive(
        lines.orderBy("file_name", "line_no") if keep_order else lines, path
    )
    return path


def append_to_archive(lines: DataFrame, path: str) -> None:
    """Append lines to an archive, partitioned by ``file_name``."""
    lines.select("file_name", "line").write.mode("append").partitionBy(
        "file_name"
    ).text(path)


def _replay_batches(
    df: DataFrame, batch_id: Column, file_format: str, *partition_by: str
) -> Iterator[str]:
    """Add batches to a new folder in ascending ``batch_id`` order, yielding its path after each.

    The input is read once regardless of the number of batches, and the folder is deleted after
    the last one. Empty input produces a single empty batch.
    """
    spark = df.sparkSession
    staging_path = scratch_path(spark, "waiting")
    output_folder = scratch_folder(spark, "delivered")
    batched_df = df.withColumn("delivery", batch_id)
    batched_df.write.save(
        staging_path, file_format, partitionBy=["delivery", *partition_by]
    )
    partition_names = sorted(
        files.list_visible_names(spark, staging_path),
        key=lambda name: int(name.split("=")[1]),
    )
    files.make_folder(spark, output_folder.path)
    for name in partition_names:
        files.rename(spark, f"{staging_path}/{name}", f"{output_folder.path}/{name}")
        yield output_folder.path
    if not partition_names:
        df.drop(*partition_by).write.save(
            f"{output_folder.path}/delivery=0", file_format
        )
        yield output_folder.path
    output_folder.remove()


def replay_archive(lines: DataFrame, groups: int) -> Iterator[str]:
    """Replay files into a new archive in up to ``groups`` batches, yielding its path after each."""
    batch_id = pmod(xxhash64("file_name"), lit(groups))
    return _replay_batches(
        lines.select("file_name", "line"), batch_id, "text", "file_name"
    )


def batch_by_half_day() -> Column:
    """Return a ``replay_topic`` batch id that groups messages by UTC half-day of arrival."""
    return floor(unix_millis("msg_time") / (12 * HOUR_MS))


def batch_by_offset_midpoint(messages: DataFrame) -> Column:
    """Return a ``replay_topic`` batch id: 0 for the lower half of the offset range, else 1."""
    midpoint = messages.selectExpr(
        "min(msg_offset) div 2 + max(msg_offset) div 2"
    ).first()[0]
    return (col("msg_offset") > lit(midpoint)).cast("int")


def replay_topic(
    messages: DataFrame, batch_id: Column | None = None
) -> Iterator[DataFrame]:
    """Replay all messages into a new topic in batches, yielding its stream after each.

    ``batch_id`` assigns each message to a batch and defaults to ``batch_by_offset_midpoint``.
    """
    batch_id = batch_by_offset_midpoint(messages) if batch_id is None else batch_id
    for path in _replay_batches(messages, batch_id, "parquet"):
        yield FolderTopic(path).read_stream(messages.sparkSession)
