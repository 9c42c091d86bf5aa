"""Text tokenization and token pair generation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chatterlens.functions.text import (
    finalize_tokens,
    is_link_or_mention,
    phrase_key,
    remove_stopwords,
    token_candidates,
)
from chatterlens.operators.joins import lookup, shuffle_join
from chatterlens.session import shuffle_partitions, temporary_settings
from chatterlens.sources.scratch import materialize, materialize_with_row_id
from chatterlens.sources.stopwords import StopWords

MAX_DISTANCE = 4
# Grouping or sorting token pairs takes up to 100 times the size of the source text in memory.
TEXT_BYTES_PER_TASK = 4_000_000

_SHUFFLED_BYTES_PER_TEXT_BYTE = 4
_STORED_BYTES_PER_TASK = 16_000_000


def tokenize(
    posts: DataFrame, stopwords: StopWords, row_stopwords_col: str | None = None
) -> DataFrame:
    """Add ``tokens``: the words of ``text`` in order, without stop words.

    The text is normalized and apostrophes are removed. Links and mentions are kept intact; other
    words are split on punctuation. ``row_stopwords_col`` names an array column of additional
    per-row stop words.
    """
    tokenized = posts.withColumn("tokens", token_candidates("text"))
    # The join is batch-only: regrouping exploded tokens in a stream needs a stateful aggregation.
    if stopwords.inline is None and not posts.isStreaming:
        filtered = _remove_stopwords_by_join(tokenized, stopwords.table())
    else:
        filtered = tokenized.withColumn(
            "tokens", remove_stopwords("tokens", stopwords.fetch())
        )
    if row_stopwords_col:
        filter_sql = (
            f"filter(tokens, word -> NOT array_contains({row_stopwords_col}, word))"
        )
        filtered = filtered.withColumn("tokens", expr(filter_sql))
    return filtered.withColumn("tokens", finalize_tokens("tokens"))


def tokenize_without_links_or_mentions(
    posts: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Add ``tokens``, excluding links and mentions because they carry little meaning."""
    words = F.filter("tokens", lambda token: ~is_link_or_mention(token))
    return tokenize(posts, stopwords).withColumn("tokens", words)


def _remove_stopwords_by_join(tokenized: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove stop words with an anti join, for lists unsuitable for inlining. Batch only."""
    indexed = materialize_with_row_id(tokenized, "_row")
    words = indexed.selectExpr("_row", "posexplode(tokens) AS (place, word)")
    filtered = lookup(words, materialize(stopwords), "word", "left_anti")
    ordered_tokens = expr(
        "sort_array(collect_list(struct(place, word))).word AS tokens"
    )
    tokens = filtered.groupBy("_row").agg(ordered_tokens)
    return shuffle_join(indexed.drop("tokens"), tokens, "_row", "left").drop("_row")


def pair_occurrences(
    tokenized: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Pair each token with the next ``max_distance`` tokens in its post, one row per pair.

    Adds the first token's 1-based ``position``, ``first_word``, ``second_word``, ``distance``
    and the pair key ``phrases``.
    """
    # posexplode_outer prevents Spark from tokenizing a second time to check for empty arrays.
    first_words = tokenized.selectExpr(
        "*", "posexplode_outer(tokens) AS (position, first_word)"
    )
    next_tokens = f"slice(tokens, position + 2, {max_distance})"
    pairs = first_words.selectExpr(
        "*", f"posexplode({next_tokens}) AS (distance, second_word)"
    )
    return pairs.withColumns(
        {
            "position": expr("position + 1"),
            "distance": expr("distance + 1"),
            "phrases": phrase_key("first_word", "second_word"),
        }
    )


@contextmanager
def sized_for_pairs(posts: DataFrame) -> Iterator[DataFrame]:
    """Yield posts repartitioned to bound the text per task, and scale shuffle partitions to match.

    This keeps per-task memory constant as the input grows. The settings are temporary, so
    materialize the result inside the ``with`` block.
    """
    spark = posts.sparkSession
    text_bytes = posts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    tasks = text_bytes // TEXT_BYTES_PER_TASK + 1
    cores = spark.sparkContext.defaultParallelism
    advisory_partition_bytes = _SHUFFLED_BYTES_PER_TEXT_BYTE * TEXT_BYTES_PER_TASK
    settings = {
        "spark.sql.shuffle.partitions": str(max(tasks, shuffle_partitions(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            advisory_partition_bytes
        ),
        "spark.sql.files.maxPartitionBytes": str(_STORED_BYTES_PER_TASK),
    }
    with temporary_settings(spark, settings):
        yield posts.repartition(max(tasks, cores)) if tasks > 1 else posts


def signed_occurrences(pairs: DataFrame) -> DataFrame:
    """Emit each pair occurrence twice: in original order, and reversed with a negated distance."""
    return pairs.selectExpr("""inline(array(
            struct(phrases, distance),
            struct(concat(second_word, ' ', first_word) AS phrases, -distance AS distance)
        ))""")
