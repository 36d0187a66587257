"""Table-level audits: raw record validation, schema drift detection and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sluiceway.functions.fields import Field, get_nested_fields
from sluiceway.functions.json import Json
from sluiceway.functions.sql import (
    alias_exprs,
    filter_array,
    literal,
    quote,
    quote_path,
    struct,
    transform,
)
from sluiceway.operators.compare import to_comparable
from sluiceway.operators.relations import full_outer_join_by_key
from sluiceway.operators.reshape import aggregate, union_with_source, evaluate_once

_SEMI_STRUCTURED_TYPES = ("map", "variant")
_PROBLEMS_TYPE = "array<struct<problem string, field_path string>>"

NO_PROBLEMS = f"CAST(array() AS {_PROBLEMS_TYPE})"


def missing_field_reason(paths: Sequence[str]) -> str:
    """Build SQL for a typed row's rejection reason, naming the first null field in ``paths``; null if all are set."""
    reasons = [
        f"CASE WHEN {quote_path(path)} IS NULL THEN {literal(f'missing: {path}')} END"
        for path in paths
    ]
    return f"coalesce({', '.join([*reasons, 'string(NULL)'])})"


def invalid_values_reason(invalid_fields: str) -> str:
    """Build SQL for a rejection reason listing the fields that failed type conversion; null if there are none."""
    return f"concat('bad_value: ', nullif(array_join({invalid_fields}, ', '), ''))"


def validate_record(
    record: Json, is_delete: str, fields: Sequence[Field], keys: Sequence[str]
) -> str:
    """Build SQL for a raw record's validation errors, as an array of ``problem`` and ``field_path`` structs.

    Values are not cast. A tombstone needs only its keys. Other records must have every required field whose
    parent object exists, and at least one non-empty declared field.
    """

    def flag_problem(condition: str, problem: str, path: str | None = None) -> str:
        problem_struct = struct(
            {"problem": literal(problem), "field_path": f"string({literal(path)})"}
        )
        return f"CASE WHEN {condition} THEN {problem_struct} END"

    def collect_problems(*checks: str) -> str:
        return f"array_compact(CAST(array({', '.join(checks)}) AS {_PROBLEMS_TYPE}))"

    def is_missing(path: str) -> str:
        parent = path.rpartition(".")[0]
        return f"{record.at(parent).is_object() if parent else 'true'} AND NOT {record.at(path).is_set()}"

    key_checks = (
        flag_problem(f"NOT {record.at(key).is_set()}", "delete_without_key", key)
        for key in dict.fromkeys(keys)
    )
    required_checks = (
        flag_problem(is_missing(field.name), "required_null", field.name)
        for field in fields
        if field.required
    )
    return f"""CASE WHEN NOT {record.is_object()} THEN {collect_problems(flag_problem("true", "not_object"))}
        WHEN {is_delete} THEN {collect_problems(*key_checks)}
        ELSE {collect_problems(*required_checks, flag_problem(_all_empty(record, fields), "all_null"))} END"""


def detect_schema_drift(
    records: DataFrame, table: str, record: Json, schemas: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Compare the field paths in all records with the declared schema of their ``table``.

    Each path is ``matching``, ``never_seen``, ``covered`` by a declared map or variant, or ``undeclared``. The
    result also counts the records that contain the path and those in which it is null.
    """
    declared_paths = _names_for_table(
        {name: [field.name for field in fields] for name, fields in schemas.items()}
    )
    container_paths = _names_for_table(
        {
            name: [
                field.name for field in fields if field.type in _SEMI_STRUCTURED_TYPES
            ]
            for name, fields in schemas.items()
        }
    )
    path_counts = _count_paths(records, table, record)
    exploded = path_counts.selectExpr(
        "*", f"explode(IF(path IS NULL, {declared_paths}, array(path))) AS field_path"
    )
    aggregations = {
        "is_declared": "bool_or(path IS NULL)",
        "record_count": "sum(seen)",
        "null_count": "sum(is_null)",
    }
    parent_containers = filter_array(
        container_paths, lambda name: f"startswith(field_path, {name} || '.')"
    )
    status = f"""CASE WHEN is_declared THEN IF(record_count > 0, 'matching', 'never_seen')
        WHEN array_size({parent_containers}) > 0 THEN 'covered' ELSE 'undeclared' END"""
    path_stats = aggregate(exploded, ["table_name", "field_path"], aggregations)
    return path_stats.selectExpr(
        "table_name", "field_path", f"{status} AS status", "record_count", "null_count"
    )


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    mapping: Mapping[str, str],
) -> DataFrame:
    """Classify each key as ``match``, ``different``, ``missing`` (source only) or ``undeleted`` (target only).

    Both inputs must be unique by key. Their rows are returned as ``source`` and ``target`` structs.

    :param mapping: maps each source column to compare to its name in the target.
    """
    source_exprs = [
        to_comparable(f"_left.{quote(name)}", source.schema[name].dataType)
        for name in mapping
    ]
    target_exprs = [
        to_comparable(f"_right.{quote(name)}", target.schema[name].dataType)
        for name in mapping.values()
    ]
    is_equal = (
        " AND ".join(
            f"{left} <=> {right}" for left, right in zip(source_exprs, target_exprs)
        )
        or "true"
    )
    outcome = f"""CASE WHEN _right IS NULL THEN 'missing' WHEN _left IS NULL THEN 'undeleted'
        WHEN {is_equal} THEN 'match' ELSE 'different' END"""
    return full_outer_join_by_key(source, target, keys).selectExpr(
        "_key.*",
        *alias_exprs({"outcome": outcome, "source": "_left", "target": "_right"}),
    )


def outcome_counts(reconciled: DataFrame) -> DataFrame:
    """Count the keys per :func:`reconcile` outcome."""
    return aggregate(reconciled, ["outcome"], {"key_count": "count(*)"})


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return union_with_source(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        "table_name",
    )


def _count_paths(records: DataFrame, table: str, record: Json) -> DataFrame:
    """Count occurrences (``seen``) and nulls (``is_null``) per ``path``, adding one null-path row per table."""

    def build_path_counts(nodes: str, seen_count: str, null_count: str) -> str:
        paths = f"array_distinct({nodes}.path)"
        return transform(
            paths,
            lambda path: struct(
                {"path": path, "seen": seen_count, "is_null": null_count}
            ),
        )

    # Records with the same schema have the same paths and nulls, so traverse only one sample per schema.
    schema_samples = aggregate(
        records,
        [f"{table} AS table_name", f"schema_of_variant({record.variant()}) AS shape"],
        {"records": "count(*)", "example": f"first({record.variant()})"},
    )
    sample_nodes = evaluate_once(
        schema_samples,
        {"nodes": Json("example").descendants()},
        keep=["table_name", "records"],
    )
    nulls = filter_array("nodes", lambda node: f"is_variant_null({node}.value)")
    sentinel = struct({"path": "string(NULL)", "seen": "0L", "is_null": "0L"})
    entries = f"concat(array({sentinel}), {build_path_counts('nodes', 'records', '0L')}, {build_path_counts(nulls, '0L', 'records')})"
    exploded = sample_nodes.selectExpr("table_name", f"inline({entries})")
    return aggregate(
        exploded,
        ["table_name", "path"],
        {"seen": "sum(seen)", "is_null": "sum(is_null)"},
    )


def _names_for_table(names_by_table: Mapping[str, Sequence[str]]) -> str:
    """Build SQL that looks up the list of names for the row's ``table_name``."""
    entries = ", ".join(
        f"{literal(table)}, array({', '.join(map(literal, names))})"
        for table, names in names_by_table.items()
    )
    return f"try_element_at(CAST(map({entries}) AS map<string, array<string>>), table_name)"


def _all_empty(record: Json, fields: Sequence[Field]) -> str:
    def is_empty(field: Field) -> str:
        value = record[field.name]
        is_empty_struct = f"{value.is_object()} AND {_all_empty(value, get_nested_fields(fields, field.name))}"
        return f"(NOT {value.is_set()} OR {is_empty_struct if field.type == 'struct' else 'false'})"

    return f"({' AND '.join(is_empty(field) for field in fields if '.' not in field.name) or 'true'})"
