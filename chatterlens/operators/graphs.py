"""Graph algorithms on edge DataFrames.

Each iteration is materialized to shared storage, which truncates lineage and lets a job survive
executor loss. Joins use ``lookup`` because high-degree nodes commonly skew the join keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chatterlens.functions.columns import constant, exprs
from chatterlens.operators.joins import (
    KeyedRows,
    lookup,
    shuffle_join,
    union_all,
    union_with_index,
)
from chatterlens.sources.scratch import IterationState, materialize
from chatterlens.sources.sizes import fits_broadcast

# Additional hops through an already broadcast table do not add stages.
_HOPS_PER_BROADCAST = 7
_HOPS_PER_SHUFFLED_STEP = 4
_MAX_TABLES_PER_UNION = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``other``) edge in both directions, keeping any extra columns."""
    extra_cols = [name for name in edges.columns if name not in ("node", "other")]
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", *extra_cols
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction round, mapping each ``node`` to a connected representative ``label``."""

    def min_component_labels(
        left: np.ndarray, right: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Label each index below ``num_nodes`` with the smallest index in its component."""
        parents = np.arange(num_nodes)
        while (parents[left] != parents[right]).any():
            lower, higher = np.sort([parents[left], parents[right]], axis=0)
            np.minimum.at(parents, higher, lower)
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return parents

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["node"], batch["other"]]
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[codes] = np.concatenate(
                [batch["node_priority"], batch["other_priority"]]
            )
            # Index nodes by priority so that every task prefers the same labels.
            priority_order = np.argsort(priority, kind="stable")
            left, right = np.argsort(priority_order)[codes].reshape(2, -1)
            labels = min_component_labels(left, right, len(priority))
            nodes = endpoints.dictionary.take(priority_order)
            columns = [
                nodes,
                nodes.take(labels),
                pa.array(priority[priority_order][labels]),
            ]
            yield pa.record_batch(columns, names=["node", "label", "priority"])

    prioritised_edges = edges.selectExpr(
        "node",
        "other",
        f"xxhash64(node, {seed}) AS node_priority",
        f"xxhash64(other, {seed}) AS other_priority",
    )
    node_type = edges.schema["node"].dataType.simpleString()
    candidate_labels = prioritised_edges.mapInArrow(
        label_batches, f"node {node_type}, label {node_type}, priority bigint"
    )
    return candidate_labels.groupBy("node").agg(
        expr("min(struct(priority, label)).label AS label")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints with their labels, dropping self-loops and duplicate edges."""
    partly_relabelled = lookup(edges, labels, "node").selectExpr(
        "other AS node", "label AS other"
    )
    relabelled = lookup(partly_relabelled.distinct(), labels, "node").filter(
        "label <> other"
    )
    canonical_edges = relabelled.selectExpr(
        "least(label, other) AS node", "greatest(label, other) AS other"
    )
    return canonical_edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Materialize the ``component`` of each ``node``, given (``node``, ``other``) edges.

    Each component is identified by an arbitrary member node. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each task merges the nodes connected within each batch of
    edges, the edges are relabelled with the merged nodes, and the graph shrinks geometrically
    regardless of its diameter.
    """
    edge_state = IterationState(edges.select("node", "other"))
    contractions = []
    for seed in itertools.count():
        labels = materialize(_contract(edge_state.rows, seed))
        contractions.append(labels)
        edge_state.advance(_relabel_edges(edge_state.rows, labels))
        if edge_state.rows.isEmpty():
            break
    components = contractions.pop().toDF("node", "component")
    for labels in reversed(contractions):
        joined = lookup(labels, components.toDF("label", "component"), "label", "left")
        components = materialize(
            joined.selectExpr("node", "nvl(component, label) AS component")
        )
    return components


def _jump_pointers(active: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's ``root`` to that ancestor's own pointer, accumulating ``depth``."""
    joined = lookup(
        active,
        pointers.toDF("root", "further", "extra", "further_done"),
        "root",
        "left",
    )
    return joined.selectExpr(
        "node",
        "nvl(further, root) AS root",
        "depth + nvl(extra, 0) AS depth",
        "nvl(further_done, true) AS done",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given an edge to its single ``parent``.

    A root is a parent with no outgoing edge. Both columns are null for nodes that lead to a cycle.
    Pointer jumping at least doubles the distance covered in each iteration, so a chain of a
    million edges takes at most twenty iterations. Only unresolved nodes are advanced.
    """
    initial = edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS done")
    active = pointers = materialize(initial)
    resolved_dfs = []
    while True:
        if not fits_broadcast(pointers):
            # Jumps only read the rows that active nodes point to, so prune the rest.
            targets = active.selectExpr("root AS node").distinct()
            pointers = materialize(shuffle_join(pointers, targets, "node", "left_semi"))
        for _ in range(_HOPS_PER_BROADCAST if fits_broadcast(pointers) else 1):
            active = _jump_pointers(active, pointers)
        updated = materialize(active)
        active = updated.filter("NOT done")
        pointers = pointers.filter("done").unionByName(updated)
        resolved_dfs.append(updated.filter("done"))
        num_resolved, num_active = updated.selectExpr(
            "count_if(done)", "count_if(NOT done)"
        ).first()
        # The node closest to its root always resolves, so no progress means only cycles remain.
        if not num_resolved or not num_active:
            break
    unresolved = active.selectExpr("node", "NULL AS root", "NULL AS depth")
    return union_all(resolved_dfs).drop("done").unionByName(unresolved)


def hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``search``'s start nodes to each reachable ``node``.

    All breadth-first searches run together, advancing several hops between materializations.
    Edges are undirected, so only the last two levels are needed for the next iteration.
    """
    # Zero-length self-loops retain already visited nodes across each hop.
    self_loops_expr = "stack(2, other, 1, node, 0) AS (other, step)"
    adjacency = materialize(
        symmetrize_edges(edges).selectExpr("node", self_loops_expr).distinct()
    )
    recent_levels = materialize(
        start_nodes.selectExpr("search", "node", "0 AS hops").distinct()
    )
    distance_dfs = [recent_levels]
    can_broadcast = fits_broadcast(adjacency)
    depth = 0
    hops_per_iteration = (
        _HOPS_PER_BROADCAST if can_broadcast else _HOPS_PER_SHUFFLED_STEP
    )
    with KeyedRows(adjacency, "node") as outgoing_edges:
        while not recent_levels.filter(f"hops = {depth}").isEmpty():
            # On a small graph each search fits in one task, so its hops need no shuffle.
            visited = (
                recent_levels.repartition("search") if can_broadcast else recent_levels
            )
            for hop in range(depth, depth + hops_per_iteration):
                neighbours = (
                    lookup(visited, adjacency, "node")
                    if can_broadcast
                    else outgoing_edges.salted_join(visited)
                )
                paths_by_target = neighbours.filter(
                    f"step = 0 OR hops = {hop}"
                ).groupBy("search", "other")
                visited = paths_by_target.agg(expr("min(hops + step)")).toDF(
                    "search", "node", "hops"
                )
            distances = materialize(visited)
            distance_dfs.append(distances.filter(f"hops > {depth}"))
            if len(distance_dfs) == _MAX_TABLES_PER_UNION:
                distance_dfs = [materialize(union_all(distance_dfs))]
            depth += hops_per_iteration
            recent_levels = distances.filter(f"hops >= {depth - 1}")
    return union_all(distance_dfs)


def _propagate_mass(edges: DataFrame, nodes: DataFrame, num_steps: int) -> DataFrame:
    """Propagate unit mass from every node and return the ``amount`` per ``node`` and ``step``."""
    mass_by_step = [nodes.selectExpr("node", "1D AS amount")]
    with KeyedRows(edges, "node") as outgoing_edges:
        for _ in range(num_steps):
            contributions = outgoing_edges.join(mass_by_step[-1]).groupBy(
                expr("other AS node")
            )
            mass_by_step.append(
                materialize(contributions.agg(expr("sum(amount * share) AS amount")))
            )
    return union_with_index(mass_by_step, "step")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and degrees (``n_in``, ``n_out``) of each ``node``.

    Expects distinct edges from ``node`` to ``other``. Mass not passed along an edge (teleport and
    dangling-node mass) is redistributed uniformly, so scores sum to 1. Each final score is thus a
    weighted sum of uniform mass propagated for different numbers of steps. Propagation runs first,
    since it needs no global aggregate between steps and only touches nodes still receiving mass.
    The weights are then derived from the per-step totals.
    """
    edges = materialize(edges.select("node", "other"))
    endpoints = edges.selectExpr(
        "stack(2, node, 0, 1, other, 1, 0) AS (node, n_in, n_out)"
    )
    degree_exprs = exprs("sum(n_in) AS n_in", "sum(n_out) AS n_out")
    nodes = materialize(endpoints.groupBy("node").agg(*degree_exprs))
    edge_weights = nodes.filter("n_out > 0").selectExpr(
        "node", f"{damping}D / n_out AS share"
    )
    propagated_mass = _propagate_mass(
        materialize(lookup(edges, edge_weights, "node")), nodes, iterations
    )

    step_totals = dict(
        propagated_mass.groupBy("step").sum("amount").take(iterations + 1)
    )
    teleport_weights: list[float] = []
    for _ in range(iterations + 1):
        edge_mass = sum(
            weight * step_totals.get(step, 0)
            for step, weight in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1 - edge_mass) / step_totals.get(0, 1))
    score = F.sum(
        col("amount") * constant(teleport_weights, "array<double>")[col("step")]
    )
    return shuffle_join(
        propagated_mass.groupBy("node").agg(score.alias("score")), nodes, "node"
    )
