"""Tests that the Voronoi join matches brute-force scoring and shuffles only viable candidates."""

from __future__ import annotations

import numpy as np
import pytest

from chatterlens.llm import neighbours
from chatterlens.llm.neighbours import top_inner_products
from tests.llm.samples import make_df, with_conflicting_columns

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_neighbours(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        candidates = (row for row in vectors if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("spread", [2, 200, 10**8])
def test_handles_ties_duplicates_and_varying_norms_across_tiles(spark, spread):
    rng = np.random.default_rng(spread)
    points = (
        rng.integers(-spread, spread, (300, 4)) * rng.integers(0, 4, (300, 1))
    ).tolist()
    rows = list(zip(rng.permutation(450).tolist(), points + [points[0]] * 150))
    vectors_df = make_df(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, 12, 20, 100
    )
    assert sorted(result_df.collect()) == brute_force_neighbours(
        [r for r in rows if r[0] % 5 == 0], rows, 5
    )


def test_distant_clusters_are_pruned_before_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(18)
    points = 1_000 * np.eye(6, dtype=int)[np.arange(900) % 6] + rng.integers(
        -3, 4, (900, 6)
    )
    rows = list(enumerate(points.tolist()))
    shuffled_row_counts = []
    original_to_tiles = neighbours._to_tiles

    def to_tiles_spy(*args):
        shuffled_row_counts.append(original_to_tiles(*args).count())
        return original_to_tiles(*args)

    monkeypatch.setattr(neighbours, "_to_tiles", to_tiles_spy)
    vectors_df = make_df(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 60"), vectors_df, 3, query_block=10
    )
    assert sorted(result_df.collect()) == brute_force_neighbours(rows[:60], rows, 3)
    assert shuffled_row_counts[1] <= 2 * len(rows)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [0.0, 0.0, 7.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [-float("inf")]),
        (None, [9.0]),
    ]
    rows = [*valid_rows, *invalid_rows, (1, [1.0, 2.0]), (2, [0.25])]
    input_df = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = with_conflicting_columns(input_df, "cell", "score", "rank")
    result_df = top_inner_products(vectors_df, vectors_df, 9)
    assert sorted(result_df.collect()) == brute_force_neighbours(
        valid_rows, valid_rows, 9
    )


def test_empty_inputs_return_no_neighbours(spark):
    single_row_df = make_df(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    empty_df = make_df(spark, [], INTEGER_EMBEDDING_SCHEMA)
    for queries_df, vectors_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, vectors_df, 5).collect() == []


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_df(
        spark, [(1, [2**40]), (2, [2**40])], INTEGER_EMBEDDING_SCHEMA
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(large_values_df, large_values_df, 1)
