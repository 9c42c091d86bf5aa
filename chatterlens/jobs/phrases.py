"""Batch job that builds the phrase, tagged post and highlight tables from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators.collocations import TOP_PHRASES, find_collocations
from chatterlens.operators.tagging import (
    SHOWN_HIGHLIGHTS,
    PhraseList,
    summarise_tags,
    tag_with_phrases,
    top_highlights,
)
from chatterlens.schemas import POST_FIELDS, select_fields
from chatterlens.sources.archive import read_post_archive
from chatterlens.sources.scratch import materialize, scratch_scope
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.stores import Store

STATS_TABLE = "review_stats"
TAGGED_TABLE = "review"
HIGHLIGHTS_TABLE = "review_highlights"
# The statistics table uses single-precision floats, so the exact phrase order cannot be
# recovered from it. This table stores the ranks and the full-precision statistics.
RANKS_TABLE = "review_ranks"

# Statistics table columns, cast to match the dashboard's database schema. A count that overflows
# 32 bits becomes null there; the ranks and highlights tables keep the full value.
_STATS_COLUMNS = (
    "phrases",
    "float(mean) AS mean",
    "float(sd) AS sd",
    "try_cast(count AS int) AS count",
    "float(cov) AS cov",
)
_HIGHLIGHT_COLUMNS = ("rank", "phrases", "count", "n_posts", "text")


def read_texts(
    spark: SparkSession, archive_path: str, finished_only: bool = True
) -> DataFrame:
    """Read each archive line's ``text``. Files are listed once, so later files are excluded."""
    return read_post_archive(
        spark, archive_path, select_fields(POST_FIELDS, ["text"]), finished_only
    )


def store_collocations(
    texts_df: DataFrame, stopwords: StopWords, store: Store, k: int = TOP_PHRASES
) -> None:
    """Overwrite the ranks and statistics tables with the top ``k`` phrases in ``texts_df``."""
    store.replace(RANKS_TABLE, find_collocations(texts_df, stopwords, k))
    store.replace(STATS_TABLE, store.read(RANKS_TABLE).selectExpr(*_STATS_COLUMNS))


def read_stored_phrases(store: Store) -> PhraseList:
    """Read the phrases stored by the last run."""
    return PhraseList(store.read(RANKS_TABLE))


def store_tagged_posts(texts_df: DataFrame, store: Store) -> None:
    """Overwrite the tagged posts table with the texts that match a stored phrase."""
    tagged_df = tag_with_phrases(texts_df, read_stored_phrases(store))
    store.replace(TAGGED_TABLE, tagged_df.select("phrases", "text"))


def store_highlights(store: Store) -> None:
    """Overwrite the highlights table with one row per phrase that has a tagged post."""
    tagged_df = store.read(TAGGED_TABLE, split_by="text")
    highlights_df = summarise_tags(tagged_df, "phrases").join(
        store.read(RANKS_TABLE), "phrases"
    )
    store.replace(HIGHLIGHTS_TABLE, highlights_df.select(*_HIGHLIGHT_COLUMNS))


def read_highlights(store: Store, n: int = SHOWN_HIGHLIGHTS) -> DataFrame:
    """Read the top ``n`` highlights for the dashboard, each with its JSON ``payload``."""
    return top_highlights(store.read(HIGHLIGHTS_TABLE), n)


def run_phrase_job(
    spark: SparkSession,
    archive_path: str,
    stopwords: StopWords,
    store: Store,
    k: int = TOP_PHRASES,
    finished_only: bool = True,
) -> None:
    """Find the archive's top phrases, tag its posts with them, and store both.

    The archive is parsed once. The much smaller text column is materialized and reused for tagging.
    """
    with scratch_scope(spark):
        texts_df = materialize(read_texts(spark, archive_path, finished_only))
        store_collocations(texts_df, stopwords, store, k)
        store_tagged_posts(texts_df, store)
