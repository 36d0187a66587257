"""Joins between synced tables. A DataFrame is only broadcast after its size has been measured."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from sluiceway.functions.sql import alias_exprs, literal, quote, quote_path, struct
from sluiceway.operators.reshape import with_columns

MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a DataFrame, which should be cheap to compute, and add a broadcast hint if it is small.

    Adaptive query execution would choose the same join, but only after shuffling the other side.
    """
    (size_bytes,) = rows.selectExpr(
        "coalesce(sum(octet_length(string(struct(*))) + 16L), 0)"
    ).first()
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``others``, using a null-safe semi join."""
    return rows.join(
        _select_join_keys(others, keys).distinct(),
        F.expr(_null_safe_join_condition(keys)),
        "left_semi",
    )


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``others``, which should be unique by key."""
    return rows.join(
        _select_join_keys(others, keys),
        F.expr(_null_safe_join_condition(keys)),
        "left_anti",
    )


@dataclass(frozen=True)
class KeySet:
    """The keys of a batch, used to filter a much larger table. Key comparison is null-safe.

    :meth:`of` computes the keys' size and range once. The range becomes a predicate for file skipping, and
    small key sets are broadcast to avoid shuffling the table.
    """

    rows: DataFrame
    ranges: Mapping[str, str]
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> KeySet:
        keys_df = _select_join_keys(rows, keys)
        row_bytes = " + ".join(
            f"coalesce(octet_length(string({name})), 0) + 16L"
            for name in keys_df.columns
        )
        total_bytes = f"coalesce(sum({row_bytes}), 0)"
        bounds_exprs = (
            f"struct(string(min({name})), string(max({name})), count_if({name} IS NULL))"
            for name in keys_df.columns
        )
        size_bytes, *bounds = keys_df.selectExpr(total_bytes, *bounds_exprs).first()
        if size_bytes > MAX_BROADCAST_BYTES:
            (size_bytes,) = keys_df.distinct().selectExpr(total_bytes).first()
        ranges = {
            key: _range_predicate(key, column.dataType, *bound)
            for key, column, bound in zip(keys, keys_df.schema, bounds)
        }
        return cls(rows, ranges, size_bytes <= MAX_BROADCAST_BYTES)

    def part(self, keys: Sequence[str]) -> KeySet:
        """Return the key set for a subset of the key columns."""
        if self.is_small:
            return KeySet(self.rows, {key: self.ranges[key] for key in keys}, True)
        return KeySet.of(self.rows, keys)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        return self._join(rows.filter(" AND ".join(self.ranges.values())), "left_semi")

    def skip(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = list(self.ranges)
        keys_df = _select_join_keys(self.rows, keys).distinct()
        return rows.join(
            broadcast(keys_df) if self.is_small else keys_df,
            F.expr(_null_safe_join_condition(keys)),
            how,
        )


def full_outer_join_by_key(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables that are unique by key, returning ``_key``, ``_left`` and ``_right`` structs."""
    key_struct = struct({name: quote_path(name) for name in keys})
    return left_df.selectExpr(f"{key_struct} AS _key", "struct(*) AS _left").join(
        right_df.selectExpr(f"{key_struct} AS _key", "struct(*) AS _right"),
        "_key",
        "full_outer",
    )


def enrich(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` from a lookup table that is unique by its join keys. Unmatched rows get nulls.

    :param on: maps each join expression over ``rows`` to the expression over ``lookup`` that it must equal.
    :param columns: maps each new column name to its expression over ``lookup``.
    """
    join_columns = {f"_join{index}": expr for index, expr in enumerate(on.values())}
    join_condition = " AND ".join(
        f"({left_expr}) = {name}" for left_expr, name in zip(on, join_columns)
    )
    right_df = lookup.selectExpr(*alias_exprs({**join_columns, **columns}))
    return rows.join(right_df, F.expr(join_condition), "left").drop(*join_columns)


def fill_from_parent(
    children: DataFrame,
    parents: DataFrame,
    on: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Fill null or empty ``columns`` in each child row from its parent's columns of the same names."""
    parent_aliases = {name: f"_parent{index}" for index, name in enumerate(columns)}
    joined_df = enrich(
        children,
        parents,
        on,
        {alias: quote(name) for name, alias in parent_aliases.items()},
    )
    fill_exprs = {
        name: f"IF(string({quote(name)}) <> '', {quote(name)}, {alias})"
        for name, alias in parent_aliases.items()
    }
    return with_columns(joined_df, fill_exprs).drop(*parent_aliases.values())


def _select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *(f"{quote_path(key)} AS _other{index}" for index, key in enumerate(keys))
    )


def _range_predicate(
    key: str,
    data_type: DataType,
    lowest: str | None,
    highest: str | None,
    null_count: int,
) -> str:
    if not isinstance(data_type, (IntegralType, StringType, DateType, TimestampType)):
        return "true"
    column = quote_path(key)
    low, high = (
        f"CAST({literal(bound)} AS {data_type.simpleString()})"
        for bound in (lowest, highest)
    )
    in_range = f"{column} >= {low} AND {column} <= {high}"
    return f"({in_range} OR {column} IS NULL)" if null_count else in_range


def _null_safe_join_condition(keys: Sequence[str]) -> str:
    return " AND ".join(
        f"{quote_path(key)} <=> _other{index}" for index, key in enumerate(keys)
    )
