"""Unsupervised topic modelling for posts.

A short post has one topic, and most of its words are common words that carry no topic signal.
The model is therefore a mixture of unigrams over a shared background (Zhai, Velivelli and Yu,
2004), fitted by expectation-maximization (EM). It is stored as a table with one row per word, so
the vocabulary need not fit on one machine. Texts are packed into blocks, and each EM iteration
shuffles one row per distinct word per block, regardless of the word's frequency in that block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from chatterlens.functions.columns import constant, exprs
from chatterlens.operators.joins import even_lookup
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.posts import drop_null_text, deduplicate_posts, with_computed
from chatterlens.operators.tokens import tokenize_without_links_or_mentions
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

BACKGROUND_SHARE = 0.7
TOPIC_WORDS = 8
BLOCK_BYTES = 16_000_000


class TopicModel(NamedTuple):
    """Topic priors (each topic's share of all words) and a materialized ``counts`` table.

    The table has each ``word``, its document frequency ``texts``, and the expected number of those
    documents in each topic: ``n0``, ``n1`` and so on.
    """

    shares: list[float]
    counts: DataFrame

    def lifts(self) -> DataFrame:
        """Add each word's lift (in-topic over overall frequency) per topic: ``lift0`` and so on."""
        lift_exprs = (
            f"n{t} / texts / shares[{t}] AS lift{t}" for t in range(len(self.shares))
        )
        return _with_topic_priors(self.counts, self.shares).selectExpr("*", *lift_exprs)

    def evidence(self, min_texts: int = 1) -> DataFrame:
        """Return the log-likelihood ratio of each ``word`` per topic: ``e0``, ``e1`` and so on."""
        log_ratios = (
            f"ln({BACKGROUND_SHARE}D + {1 - BACKGROUND_SHARE}D * lift{topic}) AS e{topic}"
            for topic in range(len(self.shares))
        )
        return (
            self.lifts().filter(f"texts >= {min_texts}").selectExpr("word", *log_ratios)
        )


def _with_topic_priors(df: DataFrame, priors: list[float]) -> DataFrame:
    """Add the priors as a column rather than literals, so iterations reuse the generated code."""
    return with_computed(df, "shares", constant(priors, "array<double>"))


def _pack_block(texts: pa.Table) -> pa.Table:
    """Dictionary-encode a block as one row: distinct ``words``, with token indices in ``uses``."""
    tokens = pc.split_pattern(texts["wording"].combine_chunks(), " ")
    encoded = tokens.flatten().dictionary_encode()
    lists = {
        "words": encoded.dictionary,
        "ids": texts["id_str"].combine_chunks().drop_null(),
    }
    int_arrays = {"uses": encoded.indices, "sizes": tokens.value_lengths()}
    return pa.table(
        {"block": texts["block"][:1]}
        | {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in lists.items()
        }
        | {name: [items.to_numpy().tobytes()] for name, items in int_arrays.items()}
    )


def _unpack_block(block: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(block[name][0].as_py(), np.int32) for name in ("uses", "sizes")
    ]


def _topic_probabilities(
    block: pa.Table, weights: pa.Table, priors: list[float]
) -> np.ndarray:
    """Compute a block's posterior probabilities from word weights, with shape (topics, texts)."""
    indices, sizes = _unpack_block(block)
    matrix = np.zeros((len(priors), len(block["words"][0])))
    matrix[:, weights["place"].to_numpy()] = [
        weights[f"e{t}"] for t in range(len(priors))
    ]
    scores = np.array(
        [np.add.reduceat(row[indices], np.cumsum(sizes) - sizes) for row in matrix]
    )
    unnormalized = np.array(priors)[:, None] * np.exp(scores - scores.max(axis=0))
    return unnormalized / unnormalized.sum(axis=0)


def _expected_counts(block: pa.Table, chances: np.ndarray) -> pa.Table:
    indices, sizes = _unpack_block(block)
    counts = {
        f"n{t}": np.bincount(indices, probs.repeat(sizes))
        for t, probs in enumerate(chances)
    }
    return pa.table(
        {"word": block["words"][0].values, "texts": np.bincount(indices)} | counts
    )


def _most_likely_topics(block: pa.Table, chances: np.ndarray) -> pa.Table:
    """Return each text's most likely topic, breaking ties by the highest topic number."""
    topic = np.int32(len(chances) - chances[::-1].argmax(axis=0))
    return pa.table(
        {"id_str": block["ids"][0].values, "topic": topic, "weight": chances.max(0)}
    )


class TextBlocks:
    """Materialized ``wording`` and ``id_str`` rows, packed into blocks of about ``BLOCK_BYTES``.

    ``id_str`` must be either non-null for every text or null for every text.
    """

    def __init__(self, texts: DataFrame) -> None:
        count = (
            texts.selectExpr("nvl(sum(octet_length(wording)), 0)").first()[0]
            // BLOCK_BYTES
            + 1
        )
        bucketed = texts.selectExpr(
            "*", f"pmod(xxhash64(id_str, wording), {count}) AS block"
        )
        schema = "block bigint, words array<string>, ids array<string>, uses binary, sizes binary"
        self._blocks = materialize(
            bucketed.groupBy("block").applyInArrow(_pack_block, schema)
        )
        words = self._blocks.selectExpr("block", "posexplode(words) AS (place, word)")
        self.words = materialize(words)

    def judge(
        self,
        weights: DataFrame,
        priors: list[float],
        output_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``output_fn`` to each block and its topic probabilities.

        ``weights`` is ``self.words`` with a weight column per topic: ``e0``, ``e1`` and so on.
        """

        def score_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
            return output_fn(block, _topic_probabilities(block, block_weights, priors))

        by_block = self._blocks.groupBy("block").cogroup(
            weights.drop("word").groupBy("block")
        )
        return by_block.applyInArrow(score_block, schema)


def fit_topics(
    documents: DataFrame, topics: int, min_texts: int, passes: int
) -> TopicModel:
    """Fit a topic model to a materialized table of ``wording`` (space-separated distinct words).

    A word in fewer than ``min_texts`` documents would only reinforce their random initialization.
    It is counted but does not affect assignments during fitting, and is used normally at inference.
    """
    blocks = TextBlocks(documents.selectExpr("wording", "string(NULL) AS id_str"))
    random_init = (f"xxhash64(word, {t}) / {2**62}D AS e{t}" for t in range(topics))
    weights = blocks.words.selectExpr("*", *random_init)
    priors = [1 / topics] * topics
    schema = (
        f"word string, texts bigint, {', '.join(f'n{t} double' for t in range(topics))}"
    )
    sum_exprs = exprs(
        "sum(texts) AS texts", *(f"sum(n{t}) AS n{t}" for t in range(topics))
    )
    for _ in range(passes):
        partial_counts = blocks.judge(weights, priors, _expected_counts, schema)
        counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
        totals = counts.selectExpr(
            *(f"nvl(sum(n{t}), 0) + 1E-9" for t in range(topics))
        ).first()
        priors = [total / sum(totals) for total in totals]
        weights = even_lookup(
            blocks.words, TopicModel(priors, counts).evidence(min_texts), "word"
        )
    return TopicModel(priors, counts)


def describe_topics(model: TopicModel) -> DataFrame:
    """Return each 1-based ``topic`` with its most distinctive words as ``topic_words``."""
    salience = ", ".join(f"n{t} * ln(lift{t})" for t in range(len(model.shares)))
    scored = model.lifts().selectExpr(
        "word", f"posexplode(array({salience})) AS (place, telling)"
    )
    top_words = top_rows(scored, [desc("telling"), "word"], TOPIC_WORDS, per=["place"])
    words_expr = "array_join(sort_array(collect_list(struct(rank, word))).word, ' ') AS topic_words"
    return top_words.groupBy(expr("place + 1 AS topic")).agg(expr(words_expr))


def assign_topics(
    posts: DataFrame,
    stopwords: StopWords,
    topics: int = 12,
    min_texts: int = 3,
    passes: int = 14,
) -> DataFrame:
    """Return each post's most likely 1-based ``topic``, probability ``weight`` and ``topic_words``.

    Texts are deduplicated before fitting, so a heavily reposted text does not become its own topic.
    The vocabulary covers every word, so only posts with no tokens get nulls.
    """
    texts = tokenize_without_links_or_mentions(
        deduplicate_posts(drop_null_text(posts), "text"), stopwords
    )
    wording_expr = "array_join(array_distinct(tokens), ' ') AS wording"
    documents = materialize(texts.selectExpr("id_str", wording_expr))
    corpus = documents.filter("wording <> ''")
    model = fit_topics(
        materialize(corpus.select("wording").distinct()), topics, min_texts, passes
    )

    blocks = TextBlocks(corpus)
    schema = "id_str string, topic int, weight double"
    weights = even_lookup(blocks.words, model.evidence(), "word")
    assigned = blocks.judge(weights, model.shares, _most_likely_topics, schema)
    # Safe to broadcast: there is only one row per topic.
    with_topic_words = assigned.join(broadcast(describe_topics(model)), "topic")
    empty_documents = documents.filter("wording = ''").select("id_str")
    result = with_topic_words.select("id_str", "topic", "weight", "topic_words")
    return result.unionByName(empty_documents, allowMissingColumns=True)
