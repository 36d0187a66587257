"""Projection, union and explode helpers for reshaping DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.sql import alias_exprs, sql_lambda, literal, quote, struct

ROWS_PER_TASK = 250_000

_RANGE_CHUNK = 4096


def evaluate_once(
    df: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a projected expression into every downstream filter that references it. Generator output
    is never inlined, so the columns are wrapped in a single-row generator.
    """
    if not columns:
        return df.selectExpr(*keep)
    return df.selectExpr(*keep, f"inline_outer(array({struct(columns)}))")


def with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns defined by SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(
    df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by expressions and compute named aggregates, all given as SQL strings."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, alias_exprs(aggregates)))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed to fit narrow rows in memory. Runs a count, which is cheap for a stored table.

    Spark sizes shuffle partitions by compressed bytes, but narrow rows take many times that in a sort or hash table.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote(source_column)}", "*")
        for name, df in dfs.items()
    )


def explode_with_position(
    df: DataFrame,
    array_expr: str,
    keep: Sequence[str],
    position_column: str,
    item_column: str,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position and the parent's ``keep`` columns."""
    exploded = df.selectExpr(
        *keep,
        f"posexplode({array_expr}) AS ({quote(position_column)}, {quote(item_column)})",
    )
    return with_columns(exploded, {position_column: f"{quote(position_column)} + 1L"})


def map_to_rows(
    df: DataFrame, map_expr: str, keep: Sequence[str], null_as: str | None = None
) -> DataFrame:
    """Explode a map into ``entry_key``/``entry_value`` rows. Null values are dropped unless ``null_as`` fills them."""
    exploded = df.selectExpr(*keep, f"explode({map_expr}) AS (entry_key, entry_value)")
    if null_as is None:
        return exploded.filter("entry_value IS NOT NULL")
    return exploded.fillna({"entry_value": null_as})


def explode_range(df: DataFrame, start: str, end: str, output_column: str) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive; an empty range drops the row.

    Ranges are exploded in chunks to keep array sizes bounded.
    """
    bounded = df.selectExpr("*", f"{start} AS _first", f"{end} AS _last").filter(
        "_first <= _last"
    )
    chunks = bounded.selectExpr(
        "*", f"explode(sequence(_first, _last, {_RANGE_CHUNK}L)) AS _chunk"
    )
    explode_expr = f"explode(sequence(_chunk, least(_chunk + {_RANGE_CHUNK - 1}, _last))) AS {quote(output_column)}"
    return chunks.selectExpr("*", explode_expr).drop("_first", "_last", "_chunk")


def explode_grid(df: DataFrame, grid_expr: str, keep: Sequence[str]) -> DataFrame:
    """Explode ragged 2D string arrays with a header row into one row per data row and header column.

    Row indexes are 1-based and include the header; column indexes are 0-based. Short rows are padded with
    empty strings and long rows are truncated. Column names come from the header, with each run of characters
    other than ASCII letters and digits replaced by an underscore; a blank header becomes ``_col<index>``.
    """

    def normalize_header(cell: str, index: str) -> str:
        cleaned = f"btrim(regexp_replace({cell}, '[^A-Za-z0-9]+', '_'), '_')"
        return f"coalesce(nullif({cleaned}, ''), concat('_col', {index}))"

    with_headers = evaluate_once(
        df,
        {
            "_names": f"transform(get({grid_expr}, 0), {sql_lambda(normalize_header, 2)})"
        },
    )
    data_rows = explode_with_position(
        with_headers, grid_expr, [*keep, "_names"], "row_index", "_cells"
    ).filter("row_index > 1")
    cells = data_rows.selectExpr(
        *keep, "row_index", "_cells", "posexplode(_names) AS (_index, column_name)"
    )
    return cells.selectExpr(
        *keep,
        "row_index",
        "bigint(_index) AS col_index",
        "column_name",
        "coalesce(get(_cells, _index), '') AS cell",
    )
