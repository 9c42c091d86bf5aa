"""Model training and inference queries on the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.models import classifiers, forecast, segments, themes, word_vectors
from chatterlens.operators.collocations import find_collocations
from chatterlens.operators.tagging import PhraseList, summarise_phrase_sentiment
from chatterlens.sources.tables import (
    read_corpus,
    read_posts_and_rules,
    read_stopword_table,
    read_table,
)


def keyword_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's keyword relevance probability with a model trained on manual labels."""
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    return classifiers.score_relevance(
        posts, labels, read_stopword_table(spark, data_dir)
    )


def post_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's sentiment with a model trained on manual labels."""
    posts = read_table(spark, data_dir, "posts")
    labels = read_table(spark, data_dir, "post_labels")
    return classifiers.score_sentiment(
        posts, labels, read_stopword_table(spark, data_dir)
    )


def phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sentiment for each top phrase, with a positive and a negative example."""
    posts, stopwords = read_corpus(spark, data_dir)
    phrases = PhraseList(find_collocations(posts, stopwords))
    return summarise_phrase_sentiment(
        posts, phrases, post_sentiment_model(spark, data_dir)
    )


def repost_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repost probability and actual outcome for each new post of the last two days."""
    return classifiers.score_repost_probability(read_table(spark, data_dir, "posts"))


def mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each keyword rule's volume forecast against the last 24 complete hours."""
    return forecast.backtest_last_day(*read_posts_and_rules(spark, data_dir))


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into four segments by account size and activity."""
    return segments.segment_authors(read_table(spark, data_dir, "posts"))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's dominant topic and that topic's top terms."""
    return themes.assign_topics(*read_corpus(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's ten nearest neighbours by embedding, to expand rules and merge variants."""
    return word_vectors.nearest_words(
        word_vectors.word_vectors(*read_corpus(spark, data_dir))
    )
