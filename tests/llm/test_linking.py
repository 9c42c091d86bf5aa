"""Tests for exact, batched verification of bucketed candidates, comparing each pair once."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chatterlens.llm import edit_distance
from chatterlens.llm.arrays import fixed_width_column
from chatterlens.llm.linking import (
    PruningBound,
    SimilaritySpec,
    _filter_chunk_candidates,
    connect,
    find_packed_candidates,
    pack_members,
    materialize_candidates,
)
from tests.llm import brute_force


@pytest.mark.parametrize("letters", ["ab ", "abcdefghé\0\U0001f600"])
def test_within_distances_is_exact_for_large_batches(letters):
    rng, texts = random.Random(20), []
    # Generate synthetic strings and randomly edited copies.
    for length in [*range(131), *rng.choices(range(131, 700), k=400)]:
        edited = text = "".join(rng.choices(letters, k=length))
        for _ in range(rng.choice([0, 1, 3, 20])):
            pos = rng.randint(0, len(edited))
            num_deleted = rng.choice([0, 1, 1, 70])
            replacement = "".join(rng.choices(letters, k=rng.choice([0, 1, 1, 70])))
            edited = edited[:pos] + replacement + edited[pos + num_deleted :]
        texts += [text, edited]
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    distances = np.array(
        [edit_distance.edit_distance(texts[a], texts[b]) for a, b in pairs.T]
    )
    for mask in (distances >= 0, distances < 4):
        selected_pairs = np.tile(pairs[:, mask], 5)
        limits = np.tile(distances[mask], 5)
        assert edit_distance.within_distances(texts, selected_pairs, limits).all()
        assert not edit_distance.within_distances(
            texts, selected_pairs, limits - 1
        ).any()


def test_within_distances_matches_brute_force_for_any_limit():
    rng = random.Random(25)
    texts = ["".join(rng.choices("aaab", k=rng.randint(0, 100))) for _ in range(20)]
    pairs = np.indices((20, 20)).reshape(2, -1)
    distances = np.array(
        [brute_force.levenshtein(texts[a], texts[b]) for a, b in pairs.T]
    )
    for limits in (
        distances,
        distances - 1,
        *(np.full(400, limit) for limit in range(40)),
    ):
        assert (
            edit_distance.within_distances(texts, pairs, limits)
            == (distances <= limits)
        ).all()


def test_candidate_filter_keeps_only_rows_with_possible_match():
    rng = np.random.default_rng(24)
    buckets, paths = np.divmod(np.sort(rng.integers(0, 3_000, 1_500)), 100)
    sketches = rng.integers(0, [256, 4], (1_500, 2))
    columns = {"bucket": buckets, "path": paths, "sketch": fixed_width_column(sketches)}
    batch = pa.record_batch(columns | {"node": np.arange(1_500)})
    bound = PruningBound(1, lambda _, suffixes: (suffixes[0] == suffixes[1]).ravel())
    similarity_spec = SimilaritySpec(
        2, None, None, admits=lambda a, b: abs(a - b) <= 20, bound=bound
    )
    bits, suffixes = sketches.T
    is_candidate = (buckets == buckets[:, None]) & (abs(paths - paths[:, None]) <= 20)
    is_candidate &= (np.bitwise_count(bits ^ bits[:, None]) <= 2) & (
        suffixes == suffixes[:, None]
    )
    expected = np.flatnonzero(
        (is_candidate.sum(axis=0) > 1) | np.isin(buckets, buckets[[0, -1]])
    )
    assert (
        _filter_chunk_candidates(batch, similarity_spec, 1_000)["node"].to_pylist()
        == expected.tolist()
    )
    assert 500 < len(expected) < 1_000


def make_member_table(rows):
    buckets, sketches, nodes = np.array(rows, np.int64).reshape(-1, 3).T
    sketch_column = fixed_width_column(sketches[:, None])
    return pa.table(
        {"bucket": buckets, "path": 0 * nodes, "sketch": sketch_column, "node": nodes}
    )


def collect_packed_candidates(spark, packed):
    candidates_df = find_packed_candidates(
        spark.createDataFrame(packed), SimilaritySpec(0, None, None), 1_000
    )
    return sorted(candidates_df.select("bucket", "node").collect())


def test_find_packed_candidates_keeps_one_bucket_per_candidate_set(spark):
    first_batch = [(bucket, 7, 1) for bucket in range(5)] + [(2, 8, 3), (5, 9, 1)]
    second_batch = [(bucket, 7, 2) for bucket in range(1, 5)] + [(4, 7, 4), (5, 9, 2)]
    packed = [
        pack_members(make_member_table(rows), 3, 100)
        for rows in (first_batch, second_batch, [])
    ]
    expected = [(1, 1), (1, 2), (4, 1), (4, 2), (4, 4), (5, 1), (5, 2)]
    assert collect_packed_candidates(spark, pa.concat_tables(packed)) == expected


def test_skewed_bucket_is_split_without_losing_members(spark):
    skewed_rows = [(bucket, node, node) for bucket in (1, 2) for node in range(200)]
    singleton_rows = [(1, 5, 200), (2, 6, 201)]
    packed = pa.concat_tables(
        pack_members(make_member_table(rows), 500, 2)
        for rows in (skewed_rows, singleton_rows)
    )
    assert max(packed["count"].to_pylist()) < 20
    expected = sorted(
        (bucket, node) for bucket, _, node in skewed_rows + singleton_rows
    )
    assert collect_packed_candidates(spark, packed) == expected


def test_pairs_sharing_multiple_buckets_are_compared_once(spark, tiny_tiles):
    comparison_count = spark.sparkContext.accumulator(0)

    def is_match(left, right):
        comparison_count.add(1)
        return abs(left - right) == 20

    similarity_spec = SimilaritySpec(0, int, is_match)
    nodes_df = spark.range(40).toDF("node")
    members_df = nodes_df.selectExpr(
        "explode(sequence(0L, 9L)) AS bucket",
        "0L AS path",
        "binary('12345678') AS sketch",
        "node",
    )
    candidates_df = materialize_candidates(
        members_df.filter("node <> bucket"), similarity_spec, 100
    )
    contents_df = nodes_df.selectExpr("node", "binary(string(node)) AS content")
    component_ids = dict(
        connect(
            candidates_df.selectExpr("*", "0 AS closeness"),
            contents_df,
            similarity_spec,
        ).collect()
    )
    assert len(set(component_ids.values())) == 20 and all(
        component_ids[n] == component_ids[n + 20] for n in range(20)
    )
    assert comparison_count.value <= 40 * 39 // 2 + 2 * 40
