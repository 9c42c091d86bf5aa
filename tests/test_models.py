"""Evaluate models on held-out data or on synthetic posts with a known structure."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from chatterlens.functions.clock import HOUR_MS
from chatterlens.models import classifiers, forecast, segments, themes, word_vectors
from chatterlens.operators.tokens import tokenize_without_links_or_mentions
from chatterlens.plans import learning
from chatterlens.plans.common_sql import (
    POSTS,
    TIMED_POSTS,
    rule_matches,
    tagged,
    tokenized,
    top_phrases,
)
from chatterlens.sources.tables import read_corpus, read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_tuples,
    run_sql,
    collect_sorted,
    stopwords,
    table,
    texts,
)

LABELLED_POSTS = f"""
SELECT id_str, md5(array_to_string(tokens, ' ')) AS wording, relevant, sentiment, held_out
FROM ({tokenized("SELECT id_str, min(text) AS text FROM posts GROUP BY id_str")})
LEFT JOIN post_labels USING (id_str)
WHERE id_str IS NOT NULL AND text IS NOT NULL"""

RECENT_CANDIDATES = f"""
WITH merged AS (
    SELECT id_str, min(ms) AS ms, min(reposted_id) AS original,
        min(in_reply_to_user_id_str) AS reply
    FROM ({TIMED_POSTS})
    WHERE id_str IS NOT NULL
    GROUP BY id_str
)
SELECT id_str, EXISTS (FROM merged AS repost WHERE repost.original = merged.id_str) AS reposted
FROM merged
WHERE original IS NULL AND reply IS NULL AND ms > (SELECT max(ms) FROM merged) - 48 * {HOUR_MS}"""


def join_labels(result, data_dir):
    scored = result.toPandas()
    posts = run_sql(LABELLED_POSTS, data_dir).to_pandas()
    assert sorted(scored["id_str"]) == sorted(posts["id_str"])
    return scored.merge(posts)


def held_out_accuracy(posts, label_col):
    held_out = posts[posts["held_out"].eq(True) & posts[label_col].notna()]
    return (held_out["predicted"] == held_out[label_col]).mean()


def test_relevance(spark, data_dir):
    posts = join_labels(learning.keyword_relevance_model(spark, data_dir), data_dir)
    assert posts["in_training"].equals(
        posts["held_out"].eq(False) & posts["relevant"].notna()
    )
    assert posts["score"].between(0, 1).all() and posts["predicted"].equals(
        posts["score"] >= 0.5
    )
    assert posts.groupby("wording")["score"].nunique().max() == 1
    if posts["in_training"].sum() >= 500:
        assert held_out_accuracy(posts, "relevant") > 0.85


def test_sentiment(spark, data_dir):
    posts = join_labels(learning.post_sentiment_model(spark, data_dir), data_dir)
    classes = ["negative", "neutral", "positive"]
    assert posts["in_training"].equals(
        posts["held_out"].eq(False) & posts["sentiment"].isin(classes)
    )
    assert (
        posts["predicted"].isin(classes).all()
        and posts["confidence"].between(0.33, 1).all()
    )
    assert posts.groupby("wording")["confidence"].nunique().max() == 1
    if posts["in_training"].sum() >= 500:
        assert held_out_accuracy(posts, "sentiment") > 0.72


def test_class_probabilities_from_sparse_features_match_model(spark):
    rng = random.Random(2)
    features = [dict.fromkeys(rng.sample(range(40), n % 5), 1.0) for n in range(60)]
    rows = [
        (float(n % 3), Vectors.sparse(512, entries))
        for n, entries in enumerate(features)
    ]
    train_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = LogisticRegression(regParam=0.1, maxIter=3).fit(train_df)
    scored = model.transform(train_df)
    comparison = scored.select(
        "probability", classifiers._class_probabilities(model, "features")
    )
    for expected, actual in comparison.collect():
        assert actual == pytest.approx(list(expected), rel=1e-12)


def test_sentiment_scoring_runs_once_without_nested_udfs(spark):
    labels = table(spark, "post_labels", [{"id_str": "1", "sentiment": "positive"}])
    posts = texts(spark, "good", "good", "")
    train_labels = labels.withColumn("held_out", lit(False))
    scored = classifiers.score_sentiment(posts, train_labels, stopwords(spark))
    plan = physical_plan(scored)
    assert plan.count("ArrowEvalPython") == 1 and "UDF(UDF(" not in plan
    assert [row[:3] for row in collect_sorted(scored)[:2]] == [
        ("1", True, "positive"),
        ("2", False, "positive"),
    ]


def test_phrase_sentiment_aggregates_predictions_of_tagged_posts(spark, odd_dir):
    dedup_sql = "SELECT id_str, min(text) AS text FROM posts WHERE id_str NOT NULL GROUP BY id_str"
    tags = run_sql(tagged(dedup_sql, top_phrases(POSTS)), odd_dir).to_pylist()
    preds = {
        row.id_str: row
        for row in learning.post_sentiment_model(spark, odd_dir).collect()
    }
    rows = learning.phrase_sentiment(spark, odd_dir).collect()
    assert {row.rank: row.n_posts for row in rows} == Counter(
        tag["rank"] for tag in tags
    )
    for row in rows:
        matches = [
            (preds[tag["id_str"]], tag["text"])
            for tag in tags
            if tag["rank"] == row.rank
        ]
        positive, negative = (
            sorted(
                (pred.confidence, text)
                for pred, text in matches
                if pred.predicted == label
            )
            for label in ("positive", "negative")
        )
        assert (row.n_positive, row.praise) == (
            len(positive),
            positive[-1][1] if positive else None,
        )
        assert (row.n_negative, row.complaint) == (
            len(negative),
            negative[-1][1] if negative else None,
        )
        assert row.balance == (len(positive) - len(negative)) / len(matches)


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir):
    posts, stop_words = read_corpus(spark, odd_dir)
    labels = read_table(spark, odd_dir, "post_labels")
    flipped = labels.withColumn("relevant", col("relevant") != col("held_out"))
    before = classifiers.score_relevance(posts, labels, stop_words)
    assert collect_sorted(before) == collect_sorted(
        classifiers.score_relevance(posts, flipped, stop_words)
    )


def test_repost_candidates_and_outcomes(spark, odd_dir):
    result = learning.repost_likelihood_model(spark, odd_dir).where(
        "score BETWEEN 0 AND 1"
    )
    assert_matches_sql(result.drop("score"), RECENT_CANDIDATES, odd_dir)


def test_repost_model_auc_exceeds_threshold(spark, sample_dir):
    scored = learning.repost_likelihood_model(spark, sample_dir).toPandas()
    margins = np.subtract.outer(
        *(scored["score"][scored["reposted"] == k].values for k in (1, 0))
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.68


def test_recent_reposts_do_not_leak_into_scores(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    before = classifiers.score_repost_probability(posts).select("id_str", "score")
    [(latest_ms,)] = collect_tuples(
        run_sql(f"SELECT max(ms) FROM ({TIMED_POSTS})", odd_dir)
    )
    recent_ms = str(latest_ms - HOUR_MS)
    reposts = [
        {
            "id_str": f"new{i}",
            "timestamp_ms": recent_ms,
            "retweeted_status": {"id_str": str(i)},
        }
        for i in range(300)
    ]
    after = classifiers.score_repost_probability(
        posts.union(table(spark, "posts", reposts))
    )
    assert dict(after.select("id_str", "score").collect()) == pytest.approx(
        dict(before.collect())
    )


def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, data_dir):
    hours = run_sql(f"SELECT ms // {HOUR_MS} FROM ({TIMED_POSTS})", data_dir)[
        0
    ].to_pylist()
    first, last = min(hours), max(hours)
    matches_sql = f"SELECT rule_id, ms // {HOUR_MS} FROM ({rule_matches(TIMED_POSTS)})"
    matches = Counter(collect_tuples(run_sql(matches_sql, data_dir)))
    train_counts = Counter(
        (rule, h % 24) for rule, h in matches.elements() if h < last - 24
    )
    train_days = Counter(h % 24 for h in range(first, last - 24))

    rows = collect_sorted(learning.mention_forecast(spark, data_dir))
    rule_hours = sorted(
        {(rule, h) for rule, _ in train_counts for h in range(last - 24, last)}
    )
    assert [row[:3] for row in rows] == [
        (r, h * HOUR_MS, matches[r, h]) for r, h in rule_hours
    ]
    assert all(row[3] >= 0 for row in rows)
    baseline_error = sum(
        abs(train_counts[r, h % 24] / train_days[h % 24] - matches[r, h])
        for r, h in rule_hours
    )
    assert sum(abs(row[3] - row[2]) for row in rows) <= 1.1 * baseline_error


def test_forecast_preserves_peak_hour_of_low_volume_rule(spark):
    daily_counts = {(1, 3): [900, 1100, 1000], (2, 15): [1, 9, 2]}
    rows = [
        (rule, 24 * d + h, n)
        for (rule, h), counts in daily_counts.items()
        for d, n in enumerate(counts)
    ]
    history = spark.createDataFrame(rows, "rule_id bigint, hour bigint, count bigint")
    result = forecast.forecast_day(history, 0, 72)
    assert result.count() == 48
    assert collect_sorted(result.where("forecast > 0")) == [
        (1, 75, 1000.0),
        (2, 87, 4.0),
    ]


def test_segments_are_ordered_with_low_within_cluster_variance(spark, data_dir):
    result = learning.author_segments(spark, data_dir)
    measures = ", ".join(
        f'greatest(max("user".{name}), 0) AS {name}' for name in segments.MEASURES
    )
    authors_sql = (
        f"SELECT user_id, {measures} FROM ({POSTS}) WHERE user_id NOT NULL GROUP BY 1"
    )
    assert_matches_sql(result.drop("segment"), authors_sql, data_dir)

    pdf = result.toPandas()
    points = np.log1p(pdf[list(segments.MEASURES)].astype(float))
    centroids = points.groupby(pdf["segment"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids["followers_count"].is_monotonic_increasing
    if len(pdf) >= 500:
        inertia = ((points.values - centroids.loc[pdf["segment"]].values) ** 2).sum()
        assert inertia < 0.2 * ((points - points.mean()).values ** 2).sum()


def test_authors_with_identical_features_share_one_segment(spark):
    posts = table(spark, "posts", [{"user": {"id_str": name}} for name in "abc"])
    assert {row.segment for row in segments.segment_authors(posts).collect()} == {1}


def make_themed_posts(spark):
    """Build posts whose words start with their topic's letter, plus one with no known words."""
    rng = random.Random(1)
    documents = [
        " ".join(f"{letter}{rng.randrange(15)}" for _ in range(8))
        for letter in "abc" * 150
    ]
    return texts(spark, *documents, "@someone https://l.example/x")


def test_topic_model_recovers_synthetic_topics(spark):
    posts = make_themed_posts(spark)
    rows = (
        themes.assign_topics(posts, stopwords(spark), topics=3)
        .join(posts, "id_str")
        .collect()
    )
    assert len(rows) == 451
    for row in rows:
        if row.text.startswith("@"):
            assert (row.topic, row.weight, row.topic_words) == (None, None, None)
        else:
            assert {word[0] for word in row.topic_words.split()} == {row.text[0]}
            assert 0.8 < row.weight <= 1


def test_every_post_gets_a_topic_with_large_vocabulary(spark):
    posts = spark.range(60_000).selectExpr("string(id) AS id_str", "'w' || id AS text")
    assigned = themes.assign_topics(posts, stopwords(spark), topics=2, passes=2)
    assert assigned.where("topic IS NOT NULL").count() == 60_000


def test_blockwise_topic_fit_matches_dense_fit(spark, large_table_joins, monkeypatch):
    monkeypatch.setattr(themes, "BLOCK_BYTES", 200)
    rng = random.Random(3)
    documents = [
        [f"w{n}" for n in rng.sample(range(40), rng.randint(1, 5))] for _ in range(60)
    ]
    documents_df = texts(spark, *map(" ".join, documents)).selectExpr("text AS wording")
    model = themes.fit_topics(documents_df, topics=2, min_texts=3, passes=3)
    noise_exprs = (
        f"xxhash64(word, {topic}) / {2**62}D AS e{topic}" for topic in range(2)
    )
    fitted = model.counts.selectExpr("*", *noise_exprs).toPandas()

    doc_term = np.array(
        [[word in doc for word in fitted["word"]] for doc in documents], float
    )
    log_weights = fitted[["e0", "e1"]].to_numpy()
    priors = 0.5
    doc_freq = doc_term.sum(axis=0)[:, None]
    for _ in range(3):
        scores = priors * np.exp(doc_term @ log_weights)
        counts = doc_term.T @ (scores / scores.sum(axis=1, keepdims=True))
        priors = counts.sum(axis=0) / counts.sum()
        log_weights = np.log(0.7 + 0.3 * counts / doc_freq / priors) * (doc_freq >= 3)
    assert fitted["texts"].sum() == sum(map(len, documents))
    assert fitted[["n0", "n1"]].to_numpy() == pytest.approx(counts)


def test_relevance_uses_full_training_vocabulary(spark):
    words_expr = (
        "array_join(transform(sequence(0, 99), n -> 'w' || id % 3000 || 'x' || n), ' ')"
    )
    ids = spark.range(6_000).selectExpr(
        "id", "string(id) AS id_str", "id % 2 = 0 AS relevant"
    )
    posts = ids.selectExpr(
        "id_str", f"IF(id < 3000, {words_expr}, 'w' || id % 3000 || 'x0') AS text"
    )
    labels = ids.selectExpr("id_str", "relevant", "id >= 3000 AS held_out")
    scored = classifiers.score_relevance(posts, labels, stopwords(spark)).join(
        labels, "id_str"
    )
    assert scored.where("predicted = relevant").count() == 6_000


def test_topics_disambiguate_keyword_senses(spark, sample_dir):
    posts = join_labels(learning.post_topics(spark, sample_dir), sample_dir)
    counts = posts.groupby(["topic", "relevant"]).size().unstack(fill_value=0)
    assert counts.max(axis=1).sum() > 1.15 * counts.sum().max()


def test_nearest_words_share_a_topic(spark, large_table_joins):
    vectors = word_vectors.word_vectors(
        make_themed_posts(spark), stopwords(spark), dimensions=6
    )
    rows = word_vectors.nearest_words(vectors, k=5).collect()
    assert len(rows) == 45 * 5
    assert all(
        row.word[0] == row.neighbour[0] and row.word != row.neighbour for row in rows
    )


def test_nearest_words_against_brute_force(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(word_vectors, "SHARD_WORDS", 300)
    monkeypatch.setattr(word_vectors, "MIN_CELL_WORDS", 200)
    vectors = word_vectors.word_vectors(*read_corpus(spark, sample_dir))
    words, matrix = zip(*vectors.collect())
    token_rows = (
        tokenize_without_links_or_mentions(*read_corpus(spark, sample_dir))
        .select("tokens")
        .collect()
    )
    assert set(words) == {
        word for row in token_rows if len(set(row.tokens)) > 1 for word in row.tokens
    }
    matrix = np.array(matrix)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(words))
    word_index = {word: i for i, word in enumerate(words)}
    tenth_best = np.sort(cosines)[:, -10]

    rows = collect_sorted(word_vectors.nearest_words(vectors))
    assert [row[:2] for row in rows] == [
        (w, rank) for w in sorted(words) for rank in range(1, 11)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    queries, neighbours = (
        [word_index[row[column]] for row in rows] for column in (0, 2)
    )
    assert [row[3] for row in rows] == pytest.approx(
        cosines[queries, neighbours], abs=1e-5
    )
    assert (cosines[queries, neighbours] >= tenth_best[queries] - 1e-6).mean() > 0.9


def test_query_words_are_replicated_once_per_region_and_probe_all_cells(
    spark, monkeypatch
):
    for limit, value in {
        "SHARD_WORDS": 12,
        "MIN_CELL_WORDS": 10,
        "REGION_WORDS": 120,
    }.items():
        monkeypatch.setattr(word_vectors, limit, value)
    matrix = np.random.default_rng(5).normal(size=(300, 8))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(f"{n:03}", vector) for n, vector in enumerate(matrix.tolist())]
    vectors = spark.createDataFrame(rows, "word string, vector array<float>")
    assigned = word_vectors._assign_cells(
        vectors, np.float32(unit_vectors[:20]), probes=20
    )
    queries, candidates = word_vectors._partition_by_region(
        assigned, cells=20, regions=3
    )
    assert (queries.count(), candidates.count()) == (900, 300)

    nearest = collect_sorted(word_vectors.nearest_words(vectors, k=3, recall=1))
    assert [int(row[2]) for row in nearest] == np.argsort(
        -unit_vectors @ unit_vectors.T
    )[:, 1:4].ravel().tolist()
