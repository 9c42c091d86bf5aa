"""Token, word pair and collocation queries on the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.functions.text import clean_text, fold_text
from chatterlens.operators import collocations, long_phrases, sketches, vocabulary
from chatterlens.operators.collocations import (
    STATISTICS_COLUMNS,
    distance_sums,
    with_statistics,
)
from chatterlens.operators.tokens import pair_occurrences, tokenize
from chatterlens.sources.replay import write_scratch_stopwords
from chatterlens.sources.stopwords import read_stopwords
from chatterlens.sources.tables import read_corpus, read_table


def _load_tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, stopwords = read_corpus(spark, data_dir)
    return tokenize(posts.select("id_str", "text"), stopwords)


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of the stop word file and the extra stop words."""
    path = write_scratch_stopwords(read_table(spark, data_dir, "stopword_lines"))
    return read_stopwords(spark, path).table()


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text normalised to lowercase ASCII, with and without punctuation."""
    return read_table(spark, data_dir, "posts").select(
        "id_str", fold_text("text").alias("folded"), clean_text("text").alias("cleaned")
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's space-separated tokens and token count."""
    return _load_tokenized_posts(spark, data_dir).selectExpr(
        "id_str", "array_join(tokens, ' ') AS tokens", "size(tokens) AS n_tokens"
    )


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered token pair (skip-gram) up to four positions apart in a post."""
    pairs = pair_occurrences(_load_tokenized_posts(spark, data_dir))
    return pairs.select("id_str", "position", "phrases", "distance")


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word pair's count and the mean and standard deviation of its distance."""
    sums = distance_sums(pair_occurrences(_load_tokenized_posts(spark, data_dir)))
    return with_statistics(sums).select(*STATISTICS_COLUMNS)


def signed_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair statistics in both directions; the sign of the mean indicates word order."""
    sums = collocations.signed_distance_sums(
        pair_occurrences(_load_tokenized_posts(spark, data_dir))
    )
    return with_statistics(sums).select(*STATISTICS_COLUMNS)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 word pairs with the lowest non-zero distance variance."""
    return collocations.find_collocations(*read_corpus(spark, data_dir))


def original_post_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations after dropping reposts and deduplicating redelivered posts."""
    return collocations.original_collocations(*read_corpus(spark, data_dir))


def rolling_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily top collocations over a three-day rolling window, with the prior day's rank."""
    return collocations.trailing_collocations(*read_corpus(spark, data_dir)).drop("cov")


def collocations_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations in each keyword rule's posts, excluding the rule's own terms."""
    rules = read_table(spark, data_dir, "track_rules")
    return collocations.rule_collocations(*read_corpus(spark, data_dir), rules).drop(
        "cov"
    )


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixed-distance pairs used by several authors, which the collocation ranking omits."""
    return collocations.fixed_distance_pairs(*read_corpus(spark, data_dir))


def pair_distance_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance histogram and frequency z-score of each frequent pair."""
    return vocabulary.distance_profiles(_load_tokenized_posts(spark, data_dir))


def pair_association_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PMI, t-score and log-likelihood for pairs that co-occur well above chance."""
    return vocabulary.association_scores(_load_tokenized_posts(spark, data_dir))


def keyword_collocates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked keyword's collocates and how often each precedes or follows it."""
    return vocabulary.keyword_neighbours(*read_corpus(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tokens by frequency with cumulative coverage, to find stop word candidates."""
    return vocabulary.ranked_vocabulary(_load_tokenized_posts(spark, data_dir))


def trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's bigrams with the highest day-over-day growth in distinct authors."""
    return vocabulary.fastest_growing_pairs(*read_corpus(spark, data_dir))


def frequent_token_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent n-grams of three to six tokens that are not subsumed by longer ones."""
    return long_phrases.frequent_ngrams(*read_corpus(spark, data_dir))


def multiword_phrase_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multiword phrases by merging adjacent tokens that almost always co-occur."""
    return long_phrases.detect_multiword_phrases(*read_corpus(spark, data_dir))


def phrase_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group collocations that share words into families (connected components)."""
    return long_phrases.cluster_pairs(*read_corpus(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pairs (heavy hitters) without counting every distinct pair."""
    return sketches.frequent_pairs(_load_tokenized_posts(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily growth in token and pair cardinality, to size the collocation job."""
    return sketches.vocabulary_growth(*read_corpus(spark, data_dir))
