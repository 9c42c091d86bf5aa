"""Read a data directory with one Parquet file or folder per table in ``schemas.TABLE_SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.schemas import TABLE_SCHEMAS
from chatterlens.sources.sizes import input_bytes
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.topics import FolderTopic

_MIN_BYTES_PER_TASK = 256 * 1024
_TARGET_BYTES_PER_CORE = 16 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return read_table_from_path(spark, table_path(data_dir, table_name), table_name)


def read_table_from_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table whose size suggests too few row groups to use all cores.

    Large tables and tables too small to split are returned unchanged.
    """
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 2 * _MIN_BYTES_PER_TASK <= size_bytes < num_cores * _TARGET_BYTES_PER_CORE:
        return df
    return df.repartition(min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))


def read_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, StopWords]:
    """Read the posts, partitioned for CPU-intensive text processing, and the stop words."""
    return spread(read_table(spark, data_dir, "posts")), read_stopword_table(
        spark, data_dir
    )


def read_posts_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the posts, partitioned for CPU-intensive text processing, and the keyword rules."""
    return spread(read_table(spark, data_dir, "posts")), read_table(
        spark, data_dir, "track_rules"
    )


def read_stopword_table(spark: SparkSession, data_dir: str) -> StopWords:
    """Read the stop words from the data directory."""
    return StopWords.from_lines(read_table(spark, data_dir, "stopword_lines"))


def read_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str = "post_messages"
) -> DataFrame:
    """Read a message table as a stream that delivers all rows in its first micro-batch."""
    return FolderTopic(table_path(data_dir, table_name)).read_stream(spark)
