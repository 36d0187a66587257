"""Apply a change data capture (CDC) feed to produce current rows (SCD type 1) or full history (SCD type 2).

Changes are ordered by the sequence column, never by arrival, and each replaces the whole row. For equal key and
sequence, deletes take precedence, then the highest tie-break value. Key comparison is null-safe. The result is
therefore the same however the changes are batched, reordered or replayed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import quote, quote_path, struct
from sluiceway.operators.compare import hash_columns
from sluiceway.operators.ordered import block_expr, over, with_next
from sluiceway.operators.relations import full_outer_join_by_key
from sluiceway.operators.reshape import (
    aggregate,
    explode_range,
    union_all,
    with_columns,
)

IS_DELETE = "_is_delete"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order`` expressions. Nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _pick_row_per_key(rows, keys, order, "max_by")


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by the ``order`` expressions."""
    return _pick_row_per_key(rows, keys, order, "min_by")


def build_change_feed(
    changes: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Combine changes and deletes into one feed with an ``_is_delete`` column. ``deletes`` needs only key and sequence."""
    is_delete = (
        f"coalesce({IS_DELETE}, false)" if IS_DELETE in changes.columns else "false"
    )
    flagged = with_columns(changes, {IS_DELETE: is_delete})
    return (
        flagged
        if deletes is None
        else union_all([flagged, with_columns(deletes, {IS_DELETE: "true"})])
    )


def tie_break_order(changes: DataFrame, tie_break: Sequence[str]) -> list[str]:
    """Return sort expressions for changes with equal key and sequence, using a row hash if ``tie_break`` is empty."""
    return [
        IS_DELETE,
        *(map(quote_path, tie_break) if tie_break else [hash_columns(changes.schema)]),
    ]


def with_validity(
    changes: DataFrame, keys: Sequence[str], sequence_by: str
) -> DataFrame:
    """Add a ``[valid_from, valid_to)`` interval to changes that are unique per key and sequence."""
    versions = changes.selectExpr("*", f"{quote_path(sequence_by)} AS {VALID_FROM}")
    block = block_expr(VALID_FROM, versions.schema[VALID_FROM].dataType)
    return with_next(
        versions,
        [quote_path(key) for key in keys],
        VALID_FROM,
        block,
        {VALID_TO: VALID_FROM},
    )


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    *,
    scd: int = 1,
    deletes: DataFrame | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD table from a change feed. Changes with a null sequence are ignored.

    With ``scd=1``, return each key's latest row, unless its latest change is a delete. With ``scd=2``, every
    upsert is a version, valid until the key's next change; ``valid_to`` is null for the current version.

    :param deletes: tombstones from a separate feed. Rows in ``changes`` are also treated as deletes if their
        ``_is_delete`` column is true.
    :param tie_break: columns that uniquely order distinct upserts with the same key and sequence.
    """
    if scd not in (1, 2):
        raise ValueError(f"scd must be 1 or 2, not {scd!r}")
    feed = build_change_feed(changes, deletes).filter(
        f"{quote_path(sequence_by)} IS NOT NULL"
    )
    tie_break_exprs = tie_break_order(feed, tie_break)
    if scd == 1:
        state = keep_last(feed, keys, [quote_path(sequence_by), *tie_break_exprs])
    else:
        state = with_validity(
            keep_last(feed, [*keys, sequence_by], tie_break_exprs), keys, sequence_by
        )
    return state.filter(f"NOT {IS_DELETE}").drop(IS_DELETE)


def snapshots_on_grid(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    grid: TimeGrid,
    end: datetime,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return a snapshot of each key's active row at every grid timestamp (``as_of``) from the origin to ``end``.

    Only a key's latest change as of each timestamp matters, so its window has at most one row per timestamp.
    """
    last_index = grid.last_number(end)
    sequence = quote_path(sequence_by)
    feed = build_change_feed(changes).filter(
        f"{sequence} <= {grid.instant(str(last_index))}"
    )
    bucketed = feed.selectExpr("*", f"greatest({grid.ceil(sequence)}, 0) AS _from")
    latest = keep_last(
        bucketed, [*keys, "_from"], [sequence, *tie_break_order(feed, tie_break)]
    )
    until_expr = f"lead(_from, 1, {last_index + 1}L) {over([quote_path(key) for key in keys], ['_from'])} - 1 AS _until"
    snapshots = explode_range(
        latest.selectExpr("*", until_expr).filter(f"NOT {IS_DELETE}"),
        "_from",
        "_until",
        "_number",
    )
    return snapshots.selectExpr(f"{grid.instant('_number')} AS as_of", "*").drop(
        "_from", "_until", "_number", IS_DELETE
    )


def merge_outcomes(
    state: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the merge ``action`` for each key in a batch, with its row before (``old``) and after (``new``) the merge.

    Both inputs must have one row per key, including tombstones. ``order`` lists the quoted columns that rank them.
    """
    old_sort_key, new_sort_key = (
        _sort_key_struct(f"{side}.{col}" for col in order)
        for side in ("_left", "_right")
    )
    merged = full_outer_join_by_key(state, batch, keys).filter("_right IS NOT NULL")
    merged = merged.selectExpr(
        "_key.*",
        "_left AS old",
        f"IF({new_sort_key} > {old_sort_key}, _right, _left) AS new",
    )
    action = f"""CASE WHEN new.{IS_DELETE} THEN IF(NOT old.{IS_DELETE}, 'delete', 'none')
        WHEN old.{IS_DELETE} IS NOT FALSE THEN 'insert'
        WHEN {_sort_key_struct(f"old.{col}" for col in order)} = {_sort_key_struct(f"new.{col}" for col in order)} THEN 'none'
        ELSE 'update' END"""
    return merged.selectExpr("*", f"{action} AS action")


def _sort_key_struct(order: Iterable[str]) -> str:
    return struct({f"part{index}": expr for index, expr in enumerate(order)})


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    if not keys:
        raise ValueError("at least one key column is needed")
    columns = rows.columns
    group_by = [
        quote(key) if key in columns else f"{quote_path(key)} AS _key{index}"
        for index, key in enumerate(dict.fromkeys(keys))
    ]
    values = struct({name: quote(name) for name in columns if name not in keys})
    deduplicated = aggregate(
        rows, group_by, {"_row": f"{agg_func}({values}, {_sort_key_struct(order)})"}
    )
    return deduplicated.selectExpr(
        *(quote(name) if name in keys else f"_row.{quote(name)}" for name in columns)
    )
