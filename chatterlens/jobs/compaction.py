"""Compact the raw archive into a typed, deduplicated Parquet table of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatterlens.functions.clock import epoch_millis, utc_day
from chatterlens.operators.posts import with_post
from chatterlens.schemas import POST_FIELDS
from chatterlens.sources.archive import read_archive_lines
from chatterlens.sources.stores import ParquetStore

COMPACT_TABLE = "posts_by_day"


def get_latest_posts(lines_df: DataFrame) -> DataFrame:
    """Return each post's last archived record as a typed row with a nullable UTC ``day``."""
    posts_df = with_post(lines_df, POST_FIELDS, "line").filter(
        "post.id_str IS NOT NULL"
    )
    latest_df = posts_df.groupBy("post.id_str").agg(
        expr("max_by(post, (file_name, line_no)) AS post")
    )
    return latest_df.select("post.*").withColumn(
        "day", utc_day(epoch_millis("timestamp_ms"))
    )


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    store: ParquetStore,
    finished_only: bool = True,
) -> None:
    """Overwrite the compacted table with the deduplicated archive posts, partitioned by day."""
    posts_df = get_latest_posts(read_archive_lines(spark, archive_path, finished_only))
    # Rebalance so that a low-volume day writes one file and a skewed day is split across tasks.
    store.replace(
        COMPACT_TABLE, posts_df.hint("rebalance", "day"), partition_by=["day"]
    )
