"""CRM objects, typed by the service's property catalogue, with their associations as id lists."""

from __future__ import annotations

from collections.abc import Sequence

from sluiceway.functions.fields import Field, to_flat_ddl
from sluiceway.functions.json import Json
from sluiceway.functions.sql import sql_lambda
from sluiceway.operators.conform import (
    Converter,
    FieldReader,
    MappingRules,
    as_data_type,
)
from sluiceway.plans.readers import first_of
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable, delete_feed
from sluiceway.sources.pages import BODY, Envelope

# The catalogue's types that are not text. Numbers are mostly money, so they keep their cents exactly.
PROPERTY_TYPES = {"number": "decimal(18, 2)", "bool": "boolean"}

# The standard objects, each with the kinds of object it is associated with.
ASSOCIATIONS = {
    "contacts": ("companies",),
    "companies": ("contacts",),
    "deals": ("contacts", "companies", "tickets"),
    "tickets": ("contacts", "companies", "deals"),
    **dict.fromkeys(
        ("calls", "emails", "meetings", "tasks", "notes"),
        ("contacts", "companies", "deals", "tickets"),
    ),
}

# The objects whose archived records can be listed, under the endpoint ``<object>_archived``.
ARCHIVABLE = ("contacts", "companies", "deals", "tickets", "emails", "tasks", "notes")

_PROPERTY_RULES = MappingRules(empty_text_is_null=True)


def object_table(
    name: str, properties: Sequence[Field] = (), history: bool = False
) -> SourceTable:
    """The table of a standard or custom object.

    Properties that the catalogue lacks are dropped. Without a catalogue, all are kept in a map of text.
    """
    kinds = ASSOCIATIONS.get(name, ())
    typed = (
        f"struct<{to_flat_ddl(properties, PROPERTY_TYPES)}>"
        if properties
        else "map<string, string>"
    )
    links = "".join(f"{kind} array<string>, " for kind in kinds)

    def read_properties(record: Json, _convert: Converter) -> str:
        return _PROPERTY_RULES.convert(record["properties"], as_data_type(typed))

    sources = {
        "properties": read_properties,
        **{kind: _associated_ids_reader(kind) for kind in kinds},
    }
    archive = delete_feed(
        f"{name}_archived",
        "id string, updatedAt timestamp",
        {"updatedAt": first_of("archivedAt", "updatedAt")},
    )
    return SourceTable(
        name,
        f"id string, createdAt timestamp, updatedAt timestamp, archived boolean, {links}properties {typed}",
        ("id",),
        "updatedAt",
        history=history,
        rules=MappingRules(sources),
        deletes=archive if name in ARCHIVABLE else None,
    )


def _associated_ids_reader(kind: str) -> FieldReader:
    """Ids from ``{results: [...]}`` or a bare list, whose entries are ids or objects with one."""

    def entry_id(element: str) -> str:
        entry = Json(element)
        return f"coalesce(IF({entry.is_object()}, {entry['id'].text()}, {entry.text()}), '')"

    def read(record: Json, _convert: Converter) -> str:
        links = record["associations"][kind]
        entries = f"coalesce({links['results'].elements()}, {links.elements()})"
        return f"coalesce(transform({entries}, {sql_lambda(entry_id)}), array())"

    return read


SERVICE = Service(
    "crm",
    Envelope(BODY["results"].elements()),
    [object_table(name) for name in ASSOCIATIONS],
    discover=lambda name, properties, _keys: object_table(name, properties),
)
