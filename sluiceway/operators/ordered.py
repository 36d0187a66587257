"""Window computations that stay parallel on skewed keys.

A standard window sends all rows of a key to one task. These operators split each key's rows into blocks in
sort order. Windows run within a block, and only one or two rows per block feed a second, per-key window.
A ``block`` expression must therefore be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sluiceway.functions.grid import TimeGrid
from sluiceway.functions.sql import alias_exprs, quote, struct
from sluiceway.operators.reshape import aggregate, with_columns

TIME_BLOCK = timedelta(hours=1)

_NUMERIC_BLOCK_SIZE = 65_536
_ISO_HOUR_LENGTH = len("2025-03-01T08")


def block_expr(column: str, data_type: DataType) -> str:
    """Build a block expression for an ordering column of any common type."""
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return TimeGrid(TIME_BLOCK).floor(f"CAST({column} AS timestamp)")
    if isinstance(data_type, NumericType):
        return f"floor({column} / {_NUMERIC_BLOCK_SIZE})"
    if isinstance(data_type, StringType):
        return f"left({column}, {_ISO_HOUR_LENGTH})"
    if isinstance(data_type, StructType):
        return block_expr(f"{column}.{quote(data_type[0].name)}", data_type[0].dataType)
    return column


def time_block(
    keys: Sequence[str], time_col: str, width: timedelta = TIME_BLOCK
) -> str:
    """Build a block ID from a row's key and time. Partitioning by it avoids shuffles in per-block operations."""
    return _block_id(keys, TimeGrid(width).floor(time_col))


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` evaluated on the key's next row, or null if none. ``order_col`` must be unique per key."""
    within_block = over([*keys, "_block"], [order_col])
    flagged_df = df.selectExpr("*", f"{block} AS _block").selectExpr(
        "*",
        f"lag(false, 1, true) {within_block} AS _opens_block",
        f"lead(false, 1, true) {within_block} AS _closes_block",
        *alias_exprs(
            {name: f"lead({expr}) {within_block}" for name, expr in columns.items()}
        ),
    )
    boundary_df = flagged_df.filter("_opens_block OR _closes_block")
    cross_block_df = with_columns(
        boundary_df,
        {
            name: f"lead({expr}) {over(keys, [order_col])}"
            for name, expr in columns.items()
        },
    )
    combined_df = flagged_df.filter("NOT _closes_block").unionByName(
        cross_block_df.filter("_closes_block")
    )
    return combined_df.drop("_block", "_opens_block", "_closes_block")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the per-key lag and lead of ``columns`` as ``previous_<name>`` and ``next_<name>``, or null if none.

    ``order_col`` must be unique per key. Unlike in :func:`with_next`, rows stay in their block, which is joined to
    the boundary values of its adjacent blocks. Later per-block operations therefore need no shuffle.
    """
    blocked_df = df.selectExpr("*", f"{_block_id(keys, block)} AS _block")
    within_block = over(["_block"], [order_col])
    across_blocks = over(["_block.owner"], ["_block.number"])
    boundary_aggs = {}
    in_block_exprs = {}
    cross_block_exprs = {}
    output_exprs = {}
    for direction, offset_fn, agg_fn in (
        ("previous", "lag", "max_by"),
        ("next", "lead", "min_by"),
    ):
        in_block_exprs[f"_has_{direction}"] = (
            f"{offset_fn}(true, 1, false) {within_block}"
        )
        for index, name in enumerate(columns):
            suffix = f"{direction}{index}"
            boundary_aggs[f"_end_{suffix}"] = f"{agg_fn}({quote(name)}, {order_col})"
            in_block_exprs[f"_inner_{suffix}"] = (
                f"{offset_fn}({quote(name)}) {within_block}"
            )
            cross_block_exprs[f"_outer_{suffix}"] = (
                f"{offset_fn}(_end_{suffix}) {across_blocks}"
            )
            output_exprs[f"{direction}_{name}"] = (
                f"IF(_has_{direction}, _inner_{suffix}, _outer_{suffix})"
            )
    cross_block_df = aggregate(blocked_df, ["_block"], boundary_aggs).selectExpr(
        "_block", *alias_exprs(cross_block_exprs)
    )
    joined_df = blocked_df.selectExpr("*", *alias_exprs(in_block_exprs)).join(
        cross_block_df, "_block", "left"
    )
    return joined_df.selectExpr(*map(quote, df.columns), *alias_exprs(output_exprs))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: str,
    output_col: str,
    amount: str = "1L",
) -> DataFrame:
    """Add the per-key cumulative sum of ``amount``. With the default ``amount``, this is the row number."""
    blocked_df = df.selectExpr("*", f"{_block_id(keys, block)} AS _block")
    offsets_df = aggregate(
        blocked_df, ["_block"], {"_total": f"sum({amount})"}
    ).selectExpr(
        "_block",
        f"coalesce(sum(_total) {over(['_block.owner'], ['_block.number'], ROWS_BEFORE_CURRENT)}, 0) AS _offset",
    )
    total = (
        f"_offset + sum({amount}) {over(['_block'], order_cols, ROWS_THROUGH_CURRENT)}"
    )
    return blocked_df.join(offsets_df, "_block").selectExpr(
        *map(quote, df.columns), f"{total} AS {quote(output_col)}"
    )


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
) -> DataFrame:
    """Join each probe row to its key's latest fact at or before the probe time. Unmatched rows get nulls.

    Probes and facts are unioned and scanned in time order instead of joined pairwise, so the work is linear.
    Facts must be unique per key and time.
    """
    fact_columns = [name for name in facts_df.columns if name not in keys]
    probe_structs_df = probes_df.selectExpr(
        *keys, f"{probe_time} AS _time", "struct(*) AS _probe"
    )
    fact_structs_df = facts_df.filter(f"{fact_time} IS NOT NULL").selectExpr(
        *keys,
        f"{fact_time} AS _time",
        f"struct({', '.join(map(quote, fact_columns))}) AS _fact",
    )
    timeline_df = probe_structs_df.unionByName(
        fact_structs_df, allowMissingColumns=True
    ).selectExpr(
        f"{_block_id(keys, TimeGrid(TIME_BLOCK).floor('_time'))} AS _block",
        "_time",
        "_probe",
        "_fact",
    )
    order_cols = ["_time", "_probe IS NOT NULL"]
    forward_filled_df = timeline_df.selectExpr(
        "_block",
        "_probe",
        f"last(_fact, true) {over(['_block'], order_cols, ROWS_THROUGH_CURRENT)} AS _fact",
        f"lead(false, 1, true) {over(['_block'], order_cols)} AS _closes_block",
    )
    prior_facts_df = forward_filled_df.filter("_closes_block").selectExpr(
        "_block",
        f"last(_fact, true) {over(['_block.owner'], ['_block.number'], ROWS_BEFORE_CURRENT)} AS _earlier",
    )
    joined_df = forward_filled_df.filter("_probe IS NOT NULL").join(
        prior_facts_df, "_block"
    )
    return joined_df.selectExpr("_probe", "coalesce(_fact, _earlier) AS _fact").select(
        "_probe.*", "_fact.*"
    )


def top_n(
    df: DataFrame,
    order_cols: Sequence[str],
    n: int,
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, overall or per group, ranked from 1.

    Spark applies the rank limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    ranked_df = df.selectExpr(
        f"row_number() {over(per, order_cols)} AS {quote(rank_col)}", "*"
    )
    return with_columns(
        ranked_df.filter(f"{quote(rank_col)} <= {n}"),
        {rank_col: f"bigint({quote(rank_col)})"},
    )


def _block_id(keys: Sequence[str], block: str) -> str:
    """Combine key and block into one struct, which is a null-safe join key and preserves window partitioning."""
    key_struct = struct({f"key{index}": key for index, key in enumerate(keys or ["0"])})
    return struct({"owner": key_struct, "number": block})
