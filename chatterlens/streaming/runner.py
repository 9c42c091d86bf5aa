"""Start streaming queries with a checkpoint location and a trigger."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatterlens.session import temporary_settings
from chatterlens.sources.scratch import scratch_scope
from chatterlens.sources.topics import Topic

Settings = Mapping[str, str]

_MAX_ROWS = 2**31 - 1

# For queries with one state row per open window. Each task shuffles only that many rows, so more
# state partitions would only add checkpoint files, regardless of post volume.
SMALL_STATE_SETTINGS: Settings = {"spark.sql.shuffle.partitions": "4"}

# For queries with one state row per post or author, where state may not fit in executor memory.
LARGE_STATE_SETTINGS: Settings = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries that resume from ``checkpoint``.

    If ``every`` is set, such as ``"1 minute"``, a query triggers a micro-batch at that interval
    until it is stopped. Otherwise it processes all available data and terminates.
    """

    checkpoint: str
    every: str | None = None
    settings: Settings | None = None

    def with_settings(self, settings: Settings) -> StreamRun:
        """Return a copy with added per-query SQL settings. Existing settings take precedence."""
        return replace(self, settings={**settings, **(self.settings or {})})

    def stage(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def to_topic(
        self, messages: DataFrame, topic: Topic, output_mode: str = "append"
    ) -> StreamingQuery:
        """Publish ``msg_value`` and an optional ``msg_key``."""
        writer = topic.stream_writer(messages, self.checkpoint)
        return self._start(messages, writer.outputMode(output_mode))

    def to_files(
        self,
        df: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> StreamingQuery:
        """Append to a directory. The sink's metadata log gives readers each row exactly once."""
        writer = df.writeStream.format(file_format).partitionBy(*partition_by)
        return self._start(df, writer.options(path=path, **options))

    def to_console(self, df: DataFrame, output_mode: str) -> StreamingQuery:
        """Print every row of each batch without truncating values."""
        writer = df.writeStream.format("console").options(
            truncate=False, numRows=_MAX_ROWS
        )
        return self._start(df, writer.outputMode(output_mode))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)``, which must be idempotent as batches can replay.

        Scratch tables created during a call are cleaned up when it returns.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        return self._start(
            df, df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(df.sparkSession, self.settings or {}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the query id of the current batch. It is stable for the life of the checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if not query_id:
        raise RuntimeError("this thread is not handling a batch of a stream")
    return query_id


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
