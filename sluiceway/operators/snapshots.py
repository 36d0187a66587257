"""Change detection between full snapshots. Comparisons are null-safe, and NaN equals NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from sluiceway.functions.sql import alias_exprs, literal, quote, struct
from sluiceway.operators.changes import VALID_FROM, VALID_TO
from sluiceway.operators.compare import (
    to_comparable,
    to_comparable_struct,
    distinct_rows,
)
from sluiceway.operators.ordered import over
from sluiceway.operators.relations import broadcast_if_small, full_outer_join_by_key
from sluiceway.operators.reshape import aggregate


def deduplicate_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An extract without repeated rows. Computing it fails if one key has differing rows."""
    value_fields = [field for field in snapshot.schema if field.name not in keys]
    if not value_fields:
        return snapshot.distinct()
    comparable = to_comparable_struct(value_fields)
    key_columns = [quote(key) for key in keys]
    row_struct = struct({field.name: quote(field.name) for field in value_fields})
    grouped = aggregate(
        snapshot,
        key_columns,
        {
            "_row": f"first({row_struct})",
            "_agree": f"min({comparable}) <=> max({comparable})",
        },
    )
    error_message = f"concat('the extract has differing rows for the key ', to_json(struct({', '.join(key_columns)})))"
    validated = grouped.filter(f"IF(_agree, true, raise_error({error_message}))")
    return validated.selectExpr(
        *(
            quote(name) if name in keys else f"_row.{quote(name)}"
            for name in snapshot.columns
        )
    )


def diff(previous: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, both of which must be unique by key.

    Deletes carry the old values, and updates list the modified columns in ``changed_columns``.
    """
    pairs = full_outer_join_by_key(previous, current, keys).selectExpr(
        "_left AS _old", "_right AS _new"
    )
    return _describe_changes(pairs, current.schema, keys, [])


def diff_series(
    snapshots: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Compute the :func:`diff` of every pair of consecutive snapshots in one pass.

    After deduplication a key has at most one row per snapshot, which bounds the size of its window partition.
    """
    version = quote(version_column)
    row_schema = StructType(
        [field for field in snapshots.schema if field.name != version_column]
    )
    version_window = over([], [version])
    versions = snapshots.select(version).distinct()
    versions = versions.selectExpr(
        version,
        f"lag({version}) {version_window} AS _before",
        f"lead({version}) {version_window} AS _after",
    )

    key_window = over([quote(key) for key in keys], [version])
    row_struct = f"struct({', '.join(map(quote, row_schema.names))})"
    versioned = distinct_rows(snapshots).join(
        broadcast_if_small(versions), version_column
    )
    with_previous = versioned.selectExpr(
        version,
        "_after",
        f"{row_struct} AS _row",
        f"CASE WHEN lag({version}) {key_window} = _before THEN lag({row_struct}) {key_window} END AS _earlier",
        f"NOT (lead({version}) {key_window} <=> _after) AS _vanishes",
    )
    upsert_struct = struct(
        {version_column: version, "_old": "_earlier", "_new": "_row"}
    )
    delete_struct = struct(
        {
            version_column: "_after",
            "_old": "CASE WHEN _vanishes THEN _row END",
            "_new": "NULL",
        }
    )
    return _describe_changes(
        with_previous.selectExpr(f"inline(array({upsert_struct}, {delete_struct}))"),
        row_schema,
        keys,
        [version],
    )


def update_scd2_history(
    open_versions: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    version: int,
) -> DataFrame:
    """Apply a snapshot that is unique by key, returning the open and newly closed SCD Type 2 versions."""
    incoming = snapshot.selectExpr(
        "*",
        f"{literal(version)} AS {VALID_FROM}",
        f"CAST(NULL AS bigint) AS {VALID_TO}",
    )
    if open_versions is None:
        return incoming
    # Schema evolution: columns newly added by the source are treated as null in existing versions.
    existing = (
        incoming.limit(0)
        .unionByName(open_versions, allowMissingColumns=True)
        .select(*map(quote, incoming.columns))
    )
    is_unchanged = f"{to_comparable_struct(snapshot.schema, '_left.')} <=> {to_comparable_struct(snapshot.schema, '_right.')}"
    closed_row = struct(
        {
            **{name: f"_left.{quote(name)}" for name in incoming.columns},
            VALID_TO: literal(version),
        }
    )
    changed_rows = f"array_compact(array(CASE WHEN _left IS NOT NULL THEN {closed_row} END, _right))"
    output_rows = f"IF(_left IS NOT NULL AND _right IS NOT NULL AND {is_unchanged}, array(_left), {changed_rows})"
    return full_outer_join_by_key(existing, incoming, keys).selectExpr(
        f"inline({output_rows})"
    )


def _describe_changes(
    pairs: DataFrame, schema: StructType, keys: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    def build_change_expr(field: StructField) -> str:
        old, new = (
            to_comparable(f"{side}.{quote(field.name)}", field.dataType)
            for side in ("_old", "_new")
        )
        return f"CASE WHEN NOT ({old} <=> {new}) THEN {literal(field.name)} END"

    change_exprs = ", ".join(
        build_change_expr(schema[name])
        for name in sorted(schema.names)
        if name not in keys
    )
    changed_columns = f"IF(_old IS NULL OR _new IS NULL, array(), array_compact(CAST(array({change_exprs}) AS array<string>)))"
    compared = pairs.selectExpr("*", f"{changed_columns} AS changed_columns")
    changes = compared.filter(
        "(_old IS NULL) <> (_new IS NULL) OR size(changed_columns) > 0"
    )
    return changes.selectExpr(
        *keep,
        "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        *alias_exprs(
            {name: f"coalesce(_new, _old).{quote(name)}" for name in schema.names}
        ),
        "changed_columns",
    )
