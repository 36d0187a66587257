"""Field readers and join helpers for mapping source records to table columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from sluiceway.functions import text
from sluiceway.functions.json import Json
from sluiceway.functions.sql import first_non_empty, sql_lambda, let, literal, quote
from sluiceway.operators.conform import FieldReader
from sluiceway.operators.relations import enrich
from sluiceway.operators.reshape import with_columns
from sluiceway.sources.records import UNLISTED_PARENT

_WHOLE_FLOAT_PATTERN = r"\.0+\s*[,}\]]"


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``body_site`` to ``bodySite``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def pascal_case(name: str) -> str:
    """Convert snake_case to PascalCase, e.g. ``template_name`` to ``TemplateName``."""
    return "".join(word.capitalize() for word in name.split("_"))


def computed(expression: str) -> FieldReader:
    """Return a reader that evaluates a SQL expression over the landed record's columns, such as ``_scope``."""
    return lambda _record, _convert: expression


def from_scope(index: int | None = None) -> FieldReader:
    """Return a reader for the parent id at ``index`` in the request's parent path, or the whole path by default."""
    scope_expr = "_scope" if index is None else text.path_segment("_scope", index)
    return lambda _record, convert: convert(Json(f"CAST({scope_expr} AS variant)"))


def from_locator(locate: Callable[[Json], Json]) -> FieldReader:
    """Return a reader that uses ``locate`` to extract a value that a dotted path cannot address."""
    return lambda record, convert: convert(locate(record))


def first_of(*paths: str) -> FieldReader:
    """Return a reader for the first convertible value among the given JSON paths."""
    return (
        lambda record, convert: f"coalesce({', '.join(convert(record.at(path)) for path in paths)})"
    )


def first_non_empty_text(*paths: str) -> FieldReader:
    """Return a reader for the first non-null, non-empty string among the given JSON paths."""
    return lambda record, _convert: first_non_empty(
        *(record.at(path).text() for path in paths)
    )


def empty_if_absent(key: str) -> FieldReader:
    """Return a string reader that maps a missing key to an empty string but preserves an explicit null."""
    return (
        lambda record, _convert: f"IF({record[key].is_written()}, {record[key].text()}, '')"
    )


def as_json(path: str | None = None) -> FieldReader:
    """Return a reader that serializes a free-form subtree, or the whole record by default, to a JSON string."""
    return lambda record, _convert: (record.at(path) if path else record).json()


def raw_json_map(record: Json, key: str) -> str:
    """Build an expression that reads the object at ``key`` as a string map, preserving key order and ``1.0`` as is.

    A variant loses both, so records that may be affected are parsed from their ``_raw`` JSON instead.
    """
    raw_map = (
        f"from_json(_raw, {literal(f'{quote(key)} map<string, string>')}).{quote(key)}"
    )
    has_object = sql_lambda(lambda value: f"contains({value}, '{{')")

    def select_map(parsed: str) -> str:
        needs_reparse = f"exists(map_values({parsed}), {has_object}) OR _raw RLIKE {literal(_WHOLE_FLOAT_PATTERN)}"
        return f"coalesce(IF({needs_reparse}, map_from_entries(map_entries({raw_map})), NULL), {parsed})"

    return let(record[key].cast("map<string, string>"), select_map)


def make_parent_join(
    join_keys: Mapping[str, str], columns: Mapping[str, str]
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a join function that adds the parent's ``columns`` to child rows and marks orphan rows as rejected."""

    def join_parents(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        enriched_df = enrich(
            child_df.drop(*columns),
            parent_df,
            join_keys,
            {**columns, "_is_listed": "true"},
        )
        return with_columns(
            enriched_df,
            {
                "_problem": f"coalesce(_problem, IF(_is_listed, NULL, '{UNLISTED_PARENT}'))"
            },
        )

    return join_parents
