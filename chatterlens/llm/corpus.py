"""Corpus table readers and shared helpers for joins, deduplication and sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    floor,
    lit,
    max_by,
    struct,
    xxhash64,
)

from chatterlens.operators.joins import even_lookup, lookup
from chatterlens.sources.scratch import materialize
from chatterlens.sources.tables import spread, table_path

_SAMPLE_BUCKETS = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for compute-heavy text processing."""
    return spread(read_corpus_table(spark, data_dir, "documents"))


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training. False for null ids."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {folds} <=> 0")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join ``df``, which may have arbitrary columns, to a lookup table, preserving column order.

    The lookup columns are appended and replace any existing columns with the same names.
    """
    left_df = df.drop(*(name for name in lookup_df.columns if name != key))
    struct_name = unique_column_name(lookup_df, "row")
    joined = join(
        left_df.select(key, struct("*").alias(struct_name)), lookup_df, key, how
    )
    return joined.select(f"{struct_name}.*", *joined.columns[2:])


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` per key.

    Only the keys, and the contents of rows with duplicate keys, are shuffled to select these rows.
    """
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_keys = materialize(
        non_null_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicates = lookup(
        non_null_df.select(key, content, struct("*").alias("row")),
        duplicate_keys,
        key,
        "semi",
    )
    deduplicated = duplicates.groupBy(key).agg(
        max_by("row", struct(content)).alias("row")
    )
    return deduplicated.select("row.*").unionByName(
        non_null_df.join(duplicate_keys, key, "anti")
    )


def bounded_sample(documents: DataFrame, size: int, *group_cols: str) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``size`` ids, overall or per group.

    Each id is hashed to a bucket. A cumulative histogram of the lowest buckets sets the cutoff, so
    no task has to rank a group. ``group_cols`` must have low cardinality, like language or class.
    """
    ids = documents.select(*group_cols, "doc_id").dropna()
    grouped_ids = ids.select("doc_id", struct(lit(0), *group_cols).alias("group"))
    group_sizes = grouped_ids.groupBy("group").agg(
        approx_count_distinct("doc_id").alias("count")
    )
    ids_with_counts = even_lookup(grouped_ids, materialize(group_sizes), "group")
    # Scale the buckets so that each holds about ``size`` / 100 ids.
    bucket = floor(
        (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count") * _SAMPLE_BUCKETS / size
    )
    candidates = ids_with_counts.withColumn("lot", bucket).filter(
        col("lot") < 2 * _SAMPLE_BUCKETS
    )
    candidates = materialize(candidates.distinct())
    running_total = expr("sum(count) OVER (PARTITION BY group ORDER BY lot)")
    histogram = (
        candidates.groupBy("group", "lot").count().withColumn("taken", running_total)
    )
    sampled_ids = even_lookup(
        candidates,
        materialize(histogram.filter(col("taken") <= size)),
        ["group", "lot"],
    )
    return even_lookup(
        documents, materialize(sampled_ids.select("doc_id")), "doc_id", "semi"
    )
