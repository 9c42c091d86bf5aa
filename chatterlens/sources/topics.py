"""Message topics backed by Kafka, or by Parquet files for deployments and tests without a broker.

Reads return the columns of ``schemas.MESSAGE_SCHEMA``. Publishing takes ``msg_value`` and an
optional ``msg_key``, as string or binary columns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chatterlens.schemas import MESSAGE_SCHEMA
from chatterlens.sources import files


class Topic(Protocol):
    """An ordered log of messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages: DataFrame) -> None:
        """Append the rows of a batch DataFrame."""

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that appends each micro-batch of the stream using ``checkpoint``."""


def _select_key_value(messages: DataFrame) -> DataFrame:
    key_expr = "msg_key" if "msg_key" in messages.columns else "NULL"
    return messages.selectExpr(
        f"binary({key_expr}) AS key", "binary(msg_value) AS value"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once. Offsets are ordered only within a Kafka partition, so messages
    also include ``msg_partition``; see ``operators.arrival``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Rename the Kafka connector's columns to match the message schema."""
        return records.selectExpr(
            "offset AS msg_offset",
            "timestamp AS msg_time",
            "key AS msg_key",
            "value AS msg_value",
            "`partition` AS msg_partition",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(self, messages: DataFrame) -> None:
        _select_key_value(messages).write.save(
            format="kafka", mode="append", **self.writer_options()
        )

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            _select_key_value(messages)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one producer at a time.

    Each batch is written to a hidden staging folder and committed by renaming it to
    ``<last offset>-<token>``, so it becomes visible atomically. The token is an idempotency key:
    a batch replayed after a crash matches the latest commit's token and is not published again.
    """

    path: str

    def create(self, spark: SparkSession) -> FolderTopic:
        """Create the folder so that consumers can start before anything is published."""
        files.make_folder(spark, self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_last_publication(self, spark: SparkSession) -> DataFrame:
        """Read only the most recently published batch."""
        return FolderTopic(f"{self.path}/{self._last_publication(spark)}").read(spark)

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        last_commit = self._last_publication(messages.sparkSession)
        self._publish_after(last_commit, messages, token or uuid.uuid4().hex)

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        # The stream is the only producer, so list the folder once and track commits in memory.
        last_commit = self.create(messages.sparkSession)._last_publication(
            messages.sparkSession
        )
        producer_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_commit
            last_commit = self._publish_after(
                last_commit, batch_df, f"{producer_id}-{batch_id}"
            )

        return messages.writeStream.foreachBatch(publish_batch)

    def _last_publication(self, spark: SparkSession) -> str:
        return max(files.list_visible_names(spark, self.path), default="")

    def _publish_after(self, last_commit: str, messages: DataFrame, token: str) -> str:
        """Publish a batch unless it is empty or a replay, and return the latest commit's name."""
        spark, (previous_offset, _, last_token) = (
            messages.sparkSession,
            last_commit.partition("-"),
        )
        staging_folder = files.ManagedFolder(spark, self.path, "_draft")
        staging_topic = FolderTopic(f"{staging_folder.path}/messages")
        # A replayed batch must still be evaluated so that a stateful query commits its state.
        _select_key_value(messages).selectExpr(
            f"{int(previous_offset or -1) + 1} + monotonically_increasing_id() AS msg_offset",
            "current_timestamp() AS msg_time",
            "key AS msg_key",
            "value AS msg_value",
        ).write.parquet(staging_topic.path)
        max_offset = staging_topic.read(spark).selectExpr("max(msg_offset)").first()[0]
        if max_offset is not None and token != last_token:
            last_commit = f"{max_offset:019d}-{token}"
            files.rename(spark, staging_topic.path, f"{self.path}/{last_commit}")
        staging_folder.remove()
        return last_commit


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, any other URI as a folder."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected kafka://servers/topic, got {uri}")
    return KafkaTopic(servers, topic_name, options or {})
