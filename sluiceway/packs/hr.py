"""An HR system that speaks OData. One generic table, driven by a field catalogue, serves every entity set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from sluiceway.functions.fields import Field, to_flat_ddl
from sluiceway.functions.json import Json
from sluiceway.functions.text import odata_date_to_iso
from sluiceway.operators.compare import distinct_rows
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.pages import BODY, Envelope

# The EDM types that convert without loss. Dates stay text, in UTC ISO form.
EXACT_TYPES = {
    "Edm.Byte": "bigint",
    "Edm.SByte": "bigint",
    "Edm.Int16": "bigint",
    "Edm.Int32": "bigint",
    "Edm.Int64": "bigint",
    "Edm.Decimal": "decimal(18, 2)",
    "Edm.Boolean": "boolean",
}
EDM_TYPES = {
    **EXACT_TYPES,
    "Edm.Single": "double",
    "Edm.Float": "double",
    "Edm.Double": "double",
    "Edm.Binary": "binary",
}

# The fields that can serve as a cursor, best first.
CURSOR_FIELDS = ("lastModifiedDateTime", "lastModifiedDate", "lastModifiedOn")


def entity_table(
    name: str,
    fields: Sequence[Field],
    keys: Sequence[str],
    types: Mapping[str, str] = EDM_TYPES,
) -> SourceTable:
    """An entity set's table: changes if it has a cursor field, else snapshots.

    Without ``keys`` it is a snapshot that drops exact duplicates only, for sets whose service repeats rows.
    """
    listed = {entry.name: entry for entry in fields if not entry.name.startswith("__")}
    cursor = next(
        (candidate for candidate in CURSOR_FIELDS if candidate in listed), None
    )
    listed.update({key: Field(key) for key in keys if key not in listed})
    columns = to_flat_ddl(listed.values(), types)
    rules = MappingRules(
        {
            entry.name: _text(entry.name)
            for entry in listed.values()
            if entry.type not in types
        }
    )
    if not keys:
        return SourceTable(name, columns, rules=rules, derive=distinct_rows)
    return SourceTable(name, columns, tuple(keys), cursor, rules=rules)


def _text(name: str) -> FieldReader:
    """Text with its date rewritten; a deferred link to other entities is no value."""

    def read(record: Json, _convert: Converter) -> str:
        value = record[name]
        return f"IF({value['__deferred'].is_written()}, NULL, {odata_date_to_iso(value.text())})"

    return read


SERVICE = Service(
    "hr",
    Envelope(f"coalesce({BODY.at('d.results').elements()}, {BODY['d'].elements()})"),
    discover=entity_table,
)
