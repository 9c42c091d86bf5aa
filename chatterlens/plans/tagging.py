"""Queries that tag the post table with its own top phrases and report on the tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import tagging
from chatterlens.operators.collocations import find_collocations
from chatterlens.operators.tagging import PhraseList
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.tables import read_corpus


def _load_tagging_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StopWords, PhraseList]:
    posts, stopwords = read_corpus(spark, data_dir)
    return posts, stopwords, PhraseList(find_collocations(posts, stopwords))


def tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post containing a top phrase, with its best-ranked match and normalised text."""
    posts, _, phrases = _load_tagging_inputs(spark, data_dir)
    return tagging.tag_with_phrases(posts, phrases).select(
        "id_str", "rank", "phrases", "text"
    )


def phrase_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and an example for each top phrase that tags at least one post."""
    posts, _, phrases = _load_tagging_inputs(spark, data_dir)
    tagged_posts = tagging.tag_with_phrases(posts, phrases)
    return tagging.summarise_tags(tagged_posts, "rank", "phrases", "count")


def highlights_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three texts with the highest follower reach for each top phrase."""
    posts, _, phrases = _load_tagging_inputs(spark, data_dir)
    return tagging.top_texts_by_reach(posts, phrases)


def sample_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 posts per top phrase for manual labelling."""
    posts, _, phrases = _load_tagging_inputs(spark, data_dir)
    return tagging.sample_by_phrase(posts, phrases)


def phrase_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly volume of each top phrase and its share of all posts in that hour."""
    posts, _, phrases = _load_tagging_inputs(spark, data_dir)
    return tagging.hourly_phrase_volume(posts, phrases)


def tag_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring tagging with the actual token-pair occurrences of each top phrase."""
    return tagging.audit_tags(*_load_tagging_inputs(spark, data_dir))


def phrase_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a top phrase with its left and right context."""
    return tagging.concordance(*_load_tagging_inputs(spark, data_dir))


def tag_posts_all_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag posts against the full collocation dictionary, not only the top 25 phrases."""
    return tagging.tag_with_dictionary(*read_corpus(spark, data_dir))
