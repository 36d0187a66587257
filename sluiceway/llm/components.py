"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.llm.scratch import ScratchDir
from sluiceway.llm.skew import aggregate_for_skew_join


def connected_components(edge_list: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each node with the minimum id in its connected component. ``edge_list`` has two id columns.

    Returns ``doc_id`` and ``component_id`` for every node except each component's minimum. In each iteration, a node
    takes its smallest neighbour as its parent, its parent edge is redirected to the grandparent, and every other edge
    is redirected to the parents of its endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components"). Path lengths halve with each iteration. The edges of a high-degree node are only aggregated or
    joined, so they are never collected in a single task.
    """
    src, dst = edge_list.columns
    edges = edge_list.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    ).filter("high > low")
    while True:
        parents = aggregate_for_skew_join(edges, "high", parent="min(low)")
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.selectExpr("high AS low", "parent AS next"), "low", "left")
            .selectExpr(
                "IF(low = parent, high, parent) AS one",
                "coalesce(next, low) AS other",
                "low != parent OR next IS NOT NULL AS moved",
            )
            .selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low", "moved"
            )
        )
        updated_edges = scratch.store(updated_edges)
        edges = updated_edges.filter("high > low").drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS doc_id", "low AS component_id").distinct()
