"""Post classifiers for relevance, sentiment and repost probability."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, unwrap_udt

from chatterlens.functions.clock import DAY_MS, HOUR_MS
from chatterlens.functions.columns import exprs
from chatterlens.operators.joins import even_lookup, lookup, shuffle_join
from chatterlens.operators.posts import (
    REPOSTED_ID,
    drop_null_text,
    deduplicate_posts,
    with_valid_millis,
)
from chatterlens.operators.tokens import tokenize
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords

SENTIMENTS = "array('negative', 'neutral', 'positive')"
MAX_HASH_BITS = 20

_PROFILE_COUNTS = ("followers_count", "friends_count", "listed_count", "statuses_count")
_TIME_OF_DAY = f"2 * pi() * (millis % {DAY_MS}) / {DAY_MS}"
_REPOST_FEATURES = (
    *(f"log1p(greatest({count}, 0))" for count in _PROFILE_COUNTS),
    "followers_count IS NULL",
    "verified",
    "log1p(length(text))",
    "contains(text, '#')",
    "contains(text, '@')",
    "contains(text, 'http')",
    f"sin({_TIME_OF_DAY})",
    f"cos({_TIME_OF_DAY})",
)


def _l2_logistic_regression(
    examples: DataFrame, **options: object
) -> LogisticRegression:
    """Build a logistic regression with a fixed prior, so more examples mean a weaker L2 penalty."""
    return LogisticRegression(
        regParam=2 / examples.count(), maxIter=20, tol=1e-4, **options
    )


def _class_probabilities(model: LogisticRegressionModel, column: str) -> Column:
    """Compute class probabilities for a column of sparse binary feature vectors.

    The model's own ``transform`` iterates over all non-zero coefficients for every row, which is
    O(posts * vocabulary). This reads only the coefficients of each row's active features.
    """
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()

    def predict_proba(indices: pa.Array) -> pa.Array:
        rows = indices.value_parent_indices().to_numpy()
        cols = indices.flatten().to_numpy()
        sums = [
            np.bincount(rows, coefficients[cols], len(indices))
            for coefficients in weights
        ]
        margins = np.column_stack(sums) + intercepts
        odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        offsets = np.arange(0, odds.size + 1, len(weights), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, (odds / odds.sum(axis=1, keepdims=True)).ravel()
        )

    return arrow_udf(predict_proba, "array<double>")(unwrap_udt(col(column))["indices"])


def _prior_smoothing_rows(
    df: DataFrame, num_classes: int, placeholder_expr: str
) -> DataFrame:
    """Return one pseudo-example per class (add-one smoothing), so no class has a zero prior."""
    classes = df.sparkSession.range(num_classes, numPartitions=1)
    return classes.selectExpr(placeholder_expr, "double(id) AS label")


def _labelled_documents(
    posts: DataFrame, labels: DataFrame, stopwords: StopWords, label_expr: str
) -> DataFrame:
    """Materialize ``id_str``, distinct ``tokens`` and a nullable ``label`` for each post with text.

    ``label_expr`` is a SQL expression over ``labels`` that gives a 0-based class index. Held-out
    labels are never read.
    """
    train_labels = labels.filter("NOT held_out").selectExpr(
        "id_str", f"double({label_expr}) AS label"
    )
    tokenized = tokenize(deduplicate_posts(drop_null_text(posts), "text"), stopwords)
    documents = tokenized.selectExpr("id_str", "array_distinct(tokens) AS tokens")
    return materialize(
        even_lookup(documents, train_labels.filter("label >= 0"), "id_str", "left")
    )


def score_relevance(
    posts: DataFrame, labels: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Score the probability that each post is about the monitored subject, using naive Bayes.

    The model is a table with one weight per token in the labelled posts, with no vocabulary limit.
    """
    documents = _labelled_documents(posts, labels, stopwords, "relevant")
    words = documents.selectExpr("id_str", "label", "explode_outer(tokens) AS word")
    count_exprs = exprs(
        "count_if(label = 1) + 1 AS yes", "count_if(label = 0) + 1 AS no"
    )
    counts = materialize(words.dropna().groupBy("word").agg(*count_exprs))
    prior_log_odds = documents.agg(*count_exprs).selectExpr("ln(yes / no)").first()[0]
    log_total_ratio = counts.selectExpr("nvl(ln(sum(yes) / sum(no)), 0)").first()[0]
    # Decimal sums are exact and order-independent, so identical texts get identical scores.
    weight_expr = f"CAST(ln(yes / no) - {log_total_ratio}D AS DECIMAL(8, 6)) AS weight"
    weights = counts.selectExpr("word", weight_expr)
    by_post = lookup(words, weights, "word", "left").groupBy("id_str", "label")
    score_expr = f"1 / (1 + exp(-({prior_log_odds}D + nvl(sum(weight), 0)))) AS score"
    return by_post.agg(expr(score_expr)).selectExpr(
        "id_str",
        "label IS NOT NULL AS in_training",
        "score",
        "score >= 0.5 AS predicted",
    )


def score_sentiment(
    posts: DataFrame, labels: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Predict each post's most likely sentiment and its probability.

    Few words carry sentiment, and logistic regression ignores the rest better than naive Bayes.
    No token is dropped: all are hashed into a feature space several times the vocabulary size.
    """
    label_expr = f"array_position({SENTIMENTS}, sentiment) - 1"
    documents = _labelled_documents(posts, labels, stopwords, label_expr)
    examples = documents.filter("label IS NOT NULL").select("tokens", "label")
    examples = materialize(examples.union(_prior_smoothing_rows(posts, 3, "array('')")))
    stats = (
        examples.selectExpr("explode(tokens)")
        .selectExpr("approx_count_distinct(col)")
        .first()
    )
    dim = 2 ** min(stats[0].bit_length() + 2, MAX_HASH_BITS)
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=dim, binary=True
    )
    model = _l2_logistic_regression(examples, standardization=False).fit(
        hasher.transform(examples)
    )
    scored = hasher.transform(documents).withColumns(
        {
            "in_training": expr("label IS NOT NULL"),
            "chances": _class_probabilities(model, "features"),
        }
    )
    argmax_expr = "int(array_position(chances, array_max(chances)))"
    return scored.selectExpr(
        "id_str",
        "in_training",
        f"element_at({SENTIMENTS}, {argmax_expr}) AS predicted",
        "array_max(chances) AS confidence",
    )


def score_repost_probability(posts: DataFrame, recent_hours: int = 48) -> DataFrame:
    """Return the repost probability and outcome of each recent post, excluding reposts and replies.

    To avoid leakage, training uses only the posts and outcomes known before the recent window.
    """
    profile_cols = (f"user.{field}" for field in (*_PROFILE_COUNTS, "verified"))
    deduplicated = deduplicate_posts(
        with_valid_millis(posts),
        "millis",
        REPOSTED_ID,
        "in_reply_to_user_id_str",
        "text",
        *profile_cols,
    )
    features = ", ".join(f"nvl(double({feature}), 0)" for feature in _REPOST_FEATURES)
    is_candidate = "reposted_id IS NULL AND in_reply_to_user_id_str IS NULL"
    inputs_expr = f"IF({is_candidate}, array({features}), NULL) AS inputs"
    history = materialize(
        deduplicated.selectExpr("id_str", "millis", "reposted_id", inputs_expr)
    )
    cutoff = history.selectExpr(
        f"nvl(max(millis), 0) - {recent_hours * HOUR_MS}"
    ).first()[0]
    first_reposts = history.groupBy(expr("reposted_id AS id_str")).agg(
        expr("min(millis) AS reposted_at")
    )
    candidates = materialize(
        shuffle_join(
            history.filter("inputs IS NOT NULL"), first_reposts, "id_str", "left"
        )
    )
    placeholder_expr = f"array_repeat(0D, {len(_REPOST_FEATURES)}) AS inputs"
    examples = (
        candidates.filter(f"millis <= {cutoff}")
        .selectExpr("inputs", f"IF(reposted_at <= {cutoff}, 1D, 0D) AS label")
        .union(_prior_smoothing_rows(posts, 2, placeholder_expr))
        .withColumn("features", array_to_vector("inputs"))
    )
    recent = candidates.filter(f"millis > {cutoff}").withColumn(
        "features", array_to_vector("inputs")
    )
    scored = _l2_logistic_regression(examples).fit(examples).transform(recent)
    return scored.select(
        "id_str",
        expr("reposted_at IS NOT NULL AS reposted"),
        vector_to_array("probability")[1].alias("score"),
    )
