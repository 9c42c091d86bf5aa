"""Test graph algorithms against plain Python reference implementations on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from chatterlens.operators.communities import find_communities
from chatterlens.operators.graphs import (
    connected_components,
    find_roots,
    hop_distances,
    page_rank,
)
from chatterlens.plans.audience import account_communities
from chatterlens.plans.audience_sql import ACCOUNT_LINKS
from chatterlens.session import temporary_settings
from tests.support import collect_tuples, run_sql, collect_sorted


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node bigint, other bigint")


def distances(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def group_nodes_by_label(labels):
    members = defaultdict(set)
    for node, label in labels:
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


def test_connected_components_with_small_arrow_batches(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(150)]
    edges += [(200, i) for i in range(201, 300)] + [(999, 999)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    rng.shuffle(edges)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result = connected_components(make_edges_df(spark, edges)).collect()
    assert len(result) == len({node for edge in edges for node in edge})
    assert group_nodes_by_label(result) == {
        frozenset(distances(edges, [a])) for a, _ in edges
    }


def test_find_roots_handles_chains_and_cycles(spark, large_table_joins):
    chain = [(i + 1, i) for i in range(21)]
    star = [(i, 3) for i in range(100, 120)]
    cyclic = [(50, 50), (60, 61), (61, 60), (62, 61)]
    edges_df = spark.createDataFrame(
        chain + star + cyclic, "node bigint, parent bigint"
    )
    assert collect_sorted(find_roots(edges_df)) == sorted(
        [(node, 0, node) for node, _ in chain]
        + [(node, 0, 4) for node, _ in star]
        + [(node, None, None) for node, _ in cyclic]
    )


def test_hop_distances_of_independent_searches(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)]
    searches = {"a": [0], "b": [0, 7], "isolated": [99]}
    sources = [(search, node) for search, nodes in searches.items() for node in nodes]
    result = hop_distances(
        spark.createDataFrame(sources, "search string, node bigint"),
        make_edges_df(spark, edges),
    )
    assert collect_sorted(result.select("search", "node", "hops")) == sorted(
        (search, node, hops)
        for search, nodes in searches.items()
        for node, hops in distances(edges, nodes).items()
    )


def test_page_rank_with_hub_and_dangling_nodes(spark, large_table_joins):
    edges = [(0, i) for i in range(1, 12)] + [(i, 0) for i in range(1, 6)] + [(1, 2)]
    out_degree, scores = Counter(a for a, _ in edges), [1 / 12] * 12
    for _ in range(4):
        dangling_share = (
            sum(score for node, score in enumerate(scores) if not out_degree[node]) / 12
        )
        scores = [
            0.15 / 12
            + 0.85
            * (
                dangling_share
                + sum(scores[a] / out_degree[a] for a, b in edges if b == node)
            )
            for node in range(12)
        ]
    result = collect_sorted(page_rank(make_edges_df(spark, edges), iterations=4))
    assert [row[1] for row in result] == pytest.approx(scores, rel=1e-12)


def test_find_communities_separates_loosely_connected_cliques(spark, large_table_joins):
    cliques = [range(0, 6), range(10, 16), range(20, 26)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [(0, 10)]
    result = (
        find_communities(make_edges_df(spark, edges))
        .select("node", "community")
        .collect()
    )
    assert group_nodes_by_label(result) == {frozenset(clique) for clique in cliques}


def test_account_communities_are_connected_modular_and_deterministic(spark, sample_dir):
    edges = {
        tuple(sorted(edge))
        for edge in collect_tuples(run_sql(ACCOUNT_LINKS, sample_dir))
    }
    degrees = Counter(account for edge in edges for account in edge)
    rows = collect_sorted(account_communities(spark, sample_dir))
    community = {account: label for account, label, _, _ in rows}
    sizes = Counter(community.values())
    assert rows == [
        (a, community[a], sizes[community[a]], degrees[a]) for a in sorted(degrees)
    ]

    internal_edges = [(a, b) for a, b in edges if community[a] == community[b]]
    groups = group_nodes_by_label(community.items())
    for members in groups:
        assert community[min(members)] == min(members)
        assert distances(internal_edges, [min(members)]).keys() == members
    expected_fraction = sum(
        (sum(degrees[a] for a in members) / 2 / len(edges)) ** 2 for members in groups
    )
    assert len(internal_edges) / len(edges) - expected_fraction > 0.55

    reordered = spark.createDataFrame(
        sorted(edges), "other string, node string"
    ).repartition(3)
    assert collect_sorted(find_communities(reordered)) == rows
