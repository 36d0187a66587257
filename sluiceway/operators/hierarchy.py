"""Traversal of hierarchies stored as adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from sluiceway.functions.sql import quote
from sluiceway.session import materialize

_JUMPS_PER_PASS = 3


def root_paths(
    nodes_df: DataFrame, key_col: str, parent_col: str, label: str
) -> DataFrame:
    """Return ``node``, ``parent``, ``root`` and the root-to-node ``path`` of labels for each node under a root.

    A root's parent is null or empty. ``key_col`` must be unique, and ``label`` is an expression over ``nodes_df``.
    Orphaned nodes, nodes in a cycle and the descendants of either are dropped.

    Uses pointer jumping: each pass joins a node's partial path to the paths of the ancestors it reaches, so
    the number of passes is logarithmic in the depth. Resolved nodes are not materialized again.
    """
    is_root = f"coalesce(string({quote(parent_col)}), '') = ''"
    pending_df = nodes_df.selectExpr(
        f"{quote(key_col)} AS node",
        f"{quote(parent_col)} AS parent",
        f"IF({is_root}, NULL, {quote(parent_col)}) AS above",
        f"{quote(key_col)} AS root",
        f"array({label}) AS path",
    )
    resolved_df = pending_df.filter("above IS NULL")
    pending_df = pending_df.filter("above IS NOT NULL")
    while True:
        ancestors_df = resolved_df.unionByName(pending_df).selectExpr(
            "node AS _node", "above AS _above", "root AS _root", "path AS _path"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending_df = _jump_pointers(pending_df, ancestors_df)
        progress = Observation()
        counts = expr("count_if(above IS NULL) AS arrived"), expr(
            "count(above) AS underway"
        )
        paths_df = materialize(pending_df.observe(progress, *counts), "root-paths")
        resolved_df = resolved_df.unionByName(paths_df.filter("above IS NULL"))
        pending_df = paths_df.filter("above IS NOT NULL")
        # If this pass resolved no nodes, the remaining ones are in or under cycles and will never resolve.
        if not all(progress.get.get(name) for name in ("arrived", "underway")):
            return resolved_df.drop("above")


def _jump_pointers(paths_df: DataFrame, ancestors_df: DataFrame) -> DataFrame:
    # Resolved nodes are shuffled by their own id and match nothing, which avoids skew on a null join key.
    join_condition = expr("coalesce(above, node) = _node AND above IS NOT NULL")
    joined_df = paths_df.join(ancestors_df, join_condition, "left").filter(
        "above IS NULL OR _node IS NOT NULL"
    )
    return joined_df.selectExpr(
        "node",
        "parent",
        "_above AS above",
        "coalesce(_root, root) AS root",
        "coalesce(concat(_path, path), path) AS path",
    )
