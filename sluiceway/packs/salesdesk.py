"""A sales desk whose modules are discovered from a field catalogue, with junction and line item tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluiceway.functions.fields import Field, to_flat_ddl
from sluiceway.functions.sql import literal
from sluiceway.operators.conform import MappingRules
from sluiceway.operators.reshape import explode_with_position
from sluiceway.plans.readers import as_json, computed, from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable, delete_feed
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD

MODIFIED_TIME = "Modified_Time"

_LOOKUP = "struct<id string, name string>"
_PERSON_LOOKUP = "struct<id string, name string, email string>"
_JSON_TYPES = ("jsonarray", "jsonobject")

# The catalogue's types that are not text.
FIELD_TYPES = {
    "integer": "bigint",
    "bigint": "bigint",
    "double": "double",
    "currency": "double",
    "percent": "double",
    "boolean": "boolean",
    "datetime": "timestamp",
    "multiselectpicklist": "array<string>",
    "lookup": _PERSON_LOOKUP,
    "ownerlookup": _PERSON_LOOKUP,
    "consent_lookup": _LOOKUP,
    "multiselectlookup": f"array<{_LOOKUP}>",
    "subform": "array<struct<id string>>",
    "RRULE": "struct<FREQ string, `INTERVAL` string>",
    "ALARM": "struct<ACTION string>",
}

_LINE_ITEM = f"""id string, Product_Name {_LOOKUP}, Quantity double, Unit_Price double, List_Price double,
    Net_Total double, Total double, Discount double, Total_After_Discount double, Tax double, Description string,
    Sequence_Number bigint"""


def deleted_records_table(module: str) -> SourceTable:
    """A module's feed of deleted records."""
    return delete_feed(
        f"{module}_deleted",
        f"id string, {MODIFIED_TIME} timestamp",
        {MODIFIED_TIME: "deleted_time"},
    )


def module_table(module: str, fields: Sequence[Field]) -> SourceTable:
    """A module's table: changes and deletes if it has a modification time, else snapshots. Attachments append."""
    fixed_types = {"id": "text", MODIFIED_TIME: "datetime"}
    listed = {"id": Field("id"), **{entry.name: entry for entry in fields}}
    typed = [
        Field(name, fixed_types.get(name, entry.type)) for name, entry in listed.items()
    ]
    columns = to_flat_ddl(typed, FIELD_TYPES)
    rules = MappingRules(
        {
            f".{entry.name}": as_json(entry.name)
            for entry in fields
            if entry.type in _JSON_TYPES
        }
    )
    if module == "Attachments":
        return SourceTable(module, columns, ("id",), mode=Mode.APPEND, rules=rules)
    if MODIFIED_TIME in listed:
        return SourceTable(
            module,
            columns,
            ("id",),
            MODIFIED_TIME,
            rules=rules,
            deletes=deleted_records_table(module),
        )
    return SourceTable(module, columns, ("id",), rules=rules)


def junction_table(name: str, parent_module: str, columns: str) -> SourceTable:
    """A many-to-many table, listed per record of the parent module."""
    sources = {
        "_junction_id": computed(f"concat(_scope, '_', {RECORD['id'].text()})"),
        "_parent_id": from_scope(),
        "_parent_module": computed(literal(parent_module)),
    }
    columns = f"_junction_id string, _parent_id string, _parent_module string, id string, {columns}"
    return SourceTable(name, columns, ("_parent_id", "id"), rules=MappingRules(sources))


def line_items_table(subform: str, parent_module: str) -> SourceTable:
    """The line items that a module's records hold in a subform. Entries without an id keep their place."""

    def items(parents: DataFrame) -> DataFrame:
        stamp = ["id AS _parent_id", f"{literal(parent_module)} AS _parent_module"]
        entries = explode_with_position(
            parents, subform, stamp, "item_position", "item"
        ).filter("item.id IS NOT NULL")
        return entries.select("_parent_id", "_parent_module", "item_position", "item.*")

    columns = f"id string, {subform} array<struct<{_LINE_ITEM}>>"
    return SourceTable(subform, columns, ("id",), endpoint=parent_module, derive=items)


# The service's tables, each with the fields that its API returns.
SERVICE = Service(
    "salesdesk",
    Envelope(
        BODY["data"].elements(),
        lists={
            name: BODY[name.lower()].elements()
            for name in ("Users", "Roles", "Profiles")
        },
    ),
    [
        SourceTable(
            "Users",
            f"""id string, name string, email string, first_name string, last_name string, role {_LOOKUP},
            profile {_LOOKUP}, status string, created_time timestamp, {MODIFIED_TIME} timestamp, confirm boolean,
            territories array<{_LOOKUP}>""",
            ("id",),
            MODIFIED_TIME,
        ),
        SourceTable(
            "Roles",
            f"id string, name string, display_label string, reporting_to {_LOOKUP}, admin_user boolean",
            ("id",),
        ),
        SourceTable(
            "Profiles",
            f"""id string, name string, display_label string, default boolean, description string,
            created_time timestamp, {MODIFIED_TIME} timestamp""",
            ("id",),
        ),
        junction_table(
            "Campaigns_Leads",
            "Campaigns",
            "First_Name string, Last_Name string, Email string, Company string, Phone string, Lead_Status string",
        ),
        junction_table(
            "Campaigns_Contacts",
            "Campaigns",
            f"First_Name string, Last_Name string, Email string, Phone string, Account_Name {_LOOKUP}",
        ),
        junction_table(
            "Contacts_X_Deals",
            "Deals",
            "Contact_Role string, name string, Email string",
        ),
        line_items_table("Quoted_Items", "Quotes"),
    ],
    discover=lambda module, fields, _keys: module_table(module, fields),
)
