"""Community detection by greedy modularity optimization with parallel merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatterlens.functions.columns import exprs
from chatterlens.functions.moments import wide
from chatterlens.operators.graphs import symmetrize_edges
from chatterlens.operators.joins import even_lookup, lookup
from chatterlens.sources.scratch import IterationState, materialize


def _propose_merges(edges: DataFrame, total_degree: int) -> DataFrame:
    """Return each community's best neighbour by modularity gain, if its volume is the larger."""
    volumes = edges.groupBy("node").agg(expr("sum(weight) AS volume"))
    cross_edges = lookup(edges.filter("node <> other"), volumes, "node")
    cross_edges = lookup(cross_edges, volumes.toDF("other", "other_volume"), "other")
    gain = f"2 * (weight - double(volume) * other_volume / {total_degree}) / {total_degree} AS gain"
    best_neighbours = cross_edges.groupBy("node", "volume").agg(
        expr(
            f"max(struct({gain}, xxhash64(other) AS lot, other, other_volume)) AS best"
        )
    )
    target_is_larger = "(best.other_volume, best.lot) > (volume, xxhash64(node))"
    return best_neighbours.filter(f"best.gain > 0 AND {target_is_larger}").selectExpr(
        "node", "best.other AS target"
    )


def _modularity(edges: DataFrame, total_degree: int) -> float:
    """Return the fraction of edge weight within communities, minus that expected at random."""
    communities = edges.groupBy("node").agg(
        *exprs(
            "sum(weight) AS volume", "sum(weight) FILTER (WHERE node = other) AS inside"
        )
    )
    totals = communities.selectExpr("sum(inside)", f"sum({wide('volume')} * volume)")
    internal_weight, squared_volume_sum = totals.fillna(0).first()
    return internal_weight / total_degree - int(squared_volume_sum) / total_degree**2


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    targets = merges.selectExpr(f"node AS {column}", "target AS _target")
    joined = lookup(df, targets, column, "left")
    return joined.withColumn(column, expr(f"nvl(_target, {column})")).drop("_target")


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Return the ``community``, ``community_size`` and ``degree`` of each ``node``.

    Edges are treated as undirected, and every node starts as a singleton community. In each
    iteration a community merges into the neighbour with the highest modularity gain, provided that
    neighbour is larger and proposes no merge itself, so communities are always connected. The
    graph is then contracted, as in the Louvain method, until an iteration gains at most
    ``min_gain``. A community is labelled by its minimum node ID. Ties are broken by hash, so the
    result is deterministic.
    """
    undirected = symmetrize_edges(
        edges.select("node", "other").filter("node <> other")
    ).distinct()
    graph = IterationState(undirected.selectExpr("*", "1L AS weight"))
    degrees = materialize(graph.rows.groupBy("node").agg(expr("count(*) AS degree")))
    total_degree = max(graph.rows.count(), 1)
    merge_history = []
    modularity = _modularity(graph.rows, total_degree)
    while True:
        proposals = materialize(_propose_merges(graph.rows, total_degree))
        merge_sources = proposals.selectExpr("node AS target")
        merges = materialize(lookup(proposals, merge_sources, "target", "left_anti"))
        contracted = _apply_merges(
            _apply_merges(graph.rows, "node", merges), "other", merges
        )
        graph.advance(
            contracted.groupBy("node", "other").agg(expr("sum(weight) AS weight"))
        )
        gain = _modularity(graph.rows, total_degree) - modularity
        # Merges that each raise modularity can lower it when combined. Discard them in that case.
        if gain > 0:
            merge_history.append(merges)
            modularity += gain
        if gain <= min_gain:
            break

    # Compose the merges in reverse, smallest set first, so the nodes are joined only once.
    assignments = merge_history.pop() if merge_history else merges.limit(0)
    for merges in reversed(merge_history):
        assignments = materialize(
            _apply_merges(merges, "target", assignments).unionByName(assignments)
        )
    assigned_nodes = even_lookup(degrees, assignments, "node", "left")
    members = materialize(
        assigned_nodes.selectExpr("node", "degree", "nvl(target, node) AS label")
    )
    communities = members.groupBy("label").agg(
        *exprs("min(node) AS community", "count(*) AS community_size")
    )
    return lookup(members, communities, "label").select(
        "node", "community", "community_size", "degree"
    )
