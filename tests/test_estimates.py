"""Approximate results stay within their documented error bounds of the exact values."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pytest

from chatterlens.functions.clock import HOUR_MS
from chatterlens.operators import sketches
from chatterlens.plans import audience, mentions, phrases, quality
from chatterlens.plans.common_sql import (
    POSTS,
    TIMED_MESSAGES,
    TIMED_POSTS,
    pairs,
    rule_matches,
    tokenized,
)
from tests.support import collect_tuples, run_sql, collect_sorted, table


def near(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def query_lists_by_key(key, value, source, data_dir):
    sql = f"SELECT {key}, list({value}) FROM ({source}) WHERE {value} IS NOT NULL GROUP BY 1"
    return dict(collect_tuples(run_sql(sql, data_dir)))


def test_unique_authors(spark, data_dir):
    authors_by_hour = query_lists_by_key(
        f"ms // {HOUR_MS}", "user_id", TIMED_POSTS, data_dir
    )

    def get_trailing_24h_authors(hour):
        return {
            author
            for lag in range(24)
            for author in authors_by_hour.get(hour - lag, [])
        }

    assert collect_sorted(audience.approx_unique_authors(spark, data_dir)) == [
        (
            hour * HOUR_MS,
            len(authors),
            near(len(set(authors))),
            near(len(get_trailing_24h_authors(hour))),
        )
        for hour, authors in sorted(authors_by_hour.items())
    ]


def assert_frequent_pairs(df, counts, support_divisor):
    total, rows = sum(counts.values()), df.collect()
    assert {row.total_pairs for row in rows} == {total}
    assert {row.phrases for row in rows} >= {
        p for p in counts if counts[p] * support_divisor >= total
    }
    for row in rows:
        assert counts[row.phrases] * 2 * support_divisor >= total
        assert 0 <= row.estimate - counts[row.phrases] <= total / (2 * support_divisor)


def test_frequent_pairs(spark, data_dir):
    counts = Counter(
        run_sql(f"SELECT phrases FROM ({pairs(POSTS)})", data_dir)[0].to_pylist()
    )
    assert_frequent_pairs(phrases.approx_frequent_pairs(spark, data_dir), counts, 5000)


def test_frequent_pairs_when_every_sketch_overflows(spark):
    rng = random.Random(1)
    second_tokens = [str(int(rng.paretovariate(0.1))) for _ in range(200_000)]
    posts = spark.createDataFrame(
        pa.table({"tokens": [["w", token] for token in second_tokens]})
    )
    counts = Counter(f"w {token}" for token in second_tokens)
    assert len(counts) > 50_000
    assert_frequent_pairs(
        sketches.frequent_pairs(posts.repartition(11), 200), counts, 200
    )


def test_vocabulary_growth(spark, data_dir):
    vocabulary = set()
    pair_counts = Counter()
    expected = []
    for day, token_lists in sorted(
        query_lists_by_key("day", "tokens", tokenized(TIMED_POSTS), data_dir).items()
    ):
        for tokens in token_lists:
            vocabulary.update(tokens)
            pair_counts.update(
                pair for gap in (1, 2, 3, 4) for pair in zip(tokens, tokens[gap:])
            )
        expected.append(
            (day, pair_counts.total(), near(len(vocabulary)), near(len(pair_counts)))
        )
    assert collect_sorted(phrases.approx_vocabulary_growth(spark, data_dir)) == expected


def test_arrival_delays(spark, data_dir):
    arrival_expr = "epoch_ms(msg_time)"
    delays_by_hour = query_lists_by_key(
        f"{arrival_expr} // {HOUR_MS}", f"{arrival_expr} - ms", TIMED_MESSAGES, data_dir
    )
    rows = collect_sorted(quality.approx_arrival_delays(spark, data_dir))
    assert [row[0] for row in rows] == [
        hour * HOUR_MS for hour in sorted(delays_by_hour)
    ]
    for hour_start, n, *estimates, max_delay in rows:
        delays = sorted(delays_by_hour[hour_start // HOUR_MS])
        assert (n, max_delay, estimates) == (len(delays), delays[-1], sorted(estimates))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_audience_overlap(spark, data_dir):
    authors_by_rule = query_lists_by_key(
        "rule_id", "user_id", rule_matches(POSTS), data_dir
    )
    audiences = sorted(
        (rule, set(authors)) for rule, authors in authors_by_rule.items()
    )
    assert collect_sorted(mentions.approx_audience_overlap(spark, data_dir)) == [
        (rule_a, rule_b, near(len(a | b)), near(len(a & b), len(a | b)))
        for rule_a, a in audiences
        for rule_b, b in audiences
        if rule_a < rule_b
    ]


def test_audience_overlap_beyond_sketch_capacity(spark):
    posts = spark.range(300_000).selectExpr(
        "struct(string(id) AS id_str) AS user",
        "array('left', 'left right', 'right')[int(id % 3)] AS text",
    )
    rules = [{"rule_id": 1, "track": "left"}, {"rule_id": 2, "track": "right"}]
    overlap = sketches.audience_overlap(posts, table(spark, "track_rules", rules))
    assert collect_tuples(overlap) == [(1, 2, near(300_000), near(100_000))]
