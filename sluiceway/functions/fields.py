"""Source field definitions and their conversion to Spark DDL schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from sluiceway.functions.sql import quote


class Field(NamedTuple):
    """A field definition using the source system's type names. Nested fields have dotted names."""

    name: str
    type: str | None = None
    required: bool | None = False


def to_flat_ddl(fields: Iterable[Field], type_mapping: Mapping[str, str]) -> str:
    """Convert fields to DDL. ``type_mapping`` maps source types to Spark types; unknown types default to string."""
    return ", ".join(
        _column_ddl(field, type_mapping.get(field.type, "string")) for field in fields
    )


def to_nested_ddl(fields: Sequence[Field], type_mapping: Mapping[str, str]) -> str:
    """Convert fields to DDL like :func:`to_flat_ddl`, grouping dotted names into structs."""
    columns = []
    for name in dict.fromkeys(field.name.split(".")[0] for field in fields):
        parent = next((field for field in fields if field.name == name), Field(name))
        children = get_nested_fields(fields, name)
        columns.append(
            _column_ddl(parent, f"struct<{to_nested_ddl(children, type_mapping)}>")
            if children
            else to_flat_ddl([parent], type_mapping)
        )
    return ", ".join(columns)


def get_nested_fields(fields: Iterable[Field], parent: str) -> list[Field]:
    """Return the fields nested under ``parent``, with the parent prefix removed from their names."""
    prefix = f"{parent}."
    return [
        field._replace(name=field.name.removeprefix(prefix))
        for field in fields
        if field.name.startswith(prefix)
    ]


def _column_ddl(field: Field, sql_type: str) -> str:
    return f"{quote(field.name)} {sql_type}{' NOT NULL' if field.required else ''}"
