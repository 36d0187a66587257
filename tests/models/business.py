import re
from datetime import timedelta

from tests.models.landed import history, last_landed, latest
from tests.models.values import (
    EPOCH,
    as_json,
    at,
    boolean,
    double,
    each,
    integer,
    listed,
    money,
    pick,
    text,
    timestamp,
)


def archived_records(landed, entity, timestamp_column):
    for _, record in landed.records("crm", f"{entity}_archived"):
        archived_at = timestamp(record.get("archivedAt")) or timestamp(
            record.get("updatedAt")
        )
        yield {
            "id": text(record.get("id")),
            timestamp_column: archived_at,
            "gone": True,
        }


def _properties(record):
    return {
        name: value
        for name, value in (record.get("properties") or {}).items()
        if value != ""
    }


def crm_deals_sync(landed):
    def extract_ids(associations):
        entries = (
            associations.get("results")
            if isinstance(associations, dict)
            else associations
        )
        return [
            text(entry.get("id") if isinstance(entry, dict) else entry) or ""
            for entry in entries or []
        ]

    rows = (
        {"id": text(record.get("id")), "updated_at": timestamp(record.get("updatedAt"))}
        | pick(
            _properties(record), text, "dealname", "dealstage", "closedate", "territory"
        )
        | pick(_properties(record), money, "amount")
        | pick(_properties(record), boolean, "is_won")
        | pick(
            record.get("associations"),
            extract_ids,
            contact_ids="contacts",
            company_ids="companies",
            ticket_ids="tickets",
        )
        for _, record in landed.records("crm", "deals")
    )
    return latest(
        [*rows, *archived_records(landed, "deals", "updated_at")], "id", "updated_at"
    )


def crm_contacts_history(landed):
    rows = (
        {"id": text(record.get("id")), "valid_from": timestamp(record.get("updatedAt"))}
        | pick(_properties(record), text, "email", "lastname")
        | pick(_properties(record), money, "visits")
        | pick(_properties(record), boolean, "opted_out")
        for _, record in landed.records("crm", "contacts")
    )
    return history([*rows, *archived_records(landed, "contacts", "valid_from")], "id")


def deleted_leads(landed, timestamp_column):
    for _, record in landed.records("salesdesk", "Leads_deleted"):
        yield {
            "id": text(record.get("id")),
            timestamp_column: timestamp(record.get("deleted_time")),
            "gone": True,
        }


def salesdesk_leads_sync(landed):
    rows = (
        {
            **pick(
                record,
                text,
                "id",
                last_name="Last_Name",
                email="Email",
                lead_status="Lead_Status",
            ),
            **pick(record, text, owner_id="Owner.id", owner_name="Owner.name"),
            "modified_time": timestamp(record.get("Modified_Time")),
            "annual_revenue": double(record.get("Annual_Revenue")),
            "no_of_employees": integer(record.get("No_of_Employees")),
            "interests": each(record.get("Interests"), "", text),
            "email_opt_out": boolean(record.get("Email_Opt_Out")),
            "tag_json": as_json(record.get("Tag")),
        }
        for _, record in landed.records("salesdesk", "Leads")
    )
    return latest(
        [*rows, *deleted_leads(landed, "modified_time")], "id", "modified_time"
    )


def salesdesk_campaign_leads(landed):
    rows = (
        {"parent_id": page["parent_path"], "parent_module": "Campaigns"}
        | pick(record, text, "id", last_name="Last_Name", lead_status="Lead_Status")
        for page, record in landed.listing("salesdesk", "Campaigns_Leads")
    )
    return [
        row | {"junction_id": f"{row['parent_id']}_{row['id']}"}
        for row in last_landed(rows, "parent_id id")
    ]


def salesdesk_quote_lines(landed):
    for quote in last_landed(
        (
            record | {"id": text(record.get("id"))}
            for _, record in landed.listing("salesdesk", "Quotes")
        ),
        "id",
    ):
        for position, item in enumerate(listed(quote.get("Quoted_Items")) or [], 1):
            if at(item, "id") is not None:
                yield (
                    {
                        "parent_id": quote["id"],
                        "parent_module": "Quotes",
                        "item_position": position,
                    }
                    | pick(
                        item,
                        text,
                        "id",
                        product_id="Product_Name.id",
                        product_name="Product_Name.name",
                    )
                    | pick(
                        item,
                        double,
                        quantity="Quantity",
                        list_price="List_Price",
                        net_total="Net_Total",
                    )
                )


def _odata_text(value):
    match = re.fullmatch(r"/Date\((-?\d+)([+-]\d{4})?\)/", text(value) or "")
    return (
        (EPOCH + timedelta(seconds=int(match[1]) // 1000)).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        if match
        else text(value)
    )


def hr_entities_sync(landed):
    type_mapping = {
        f"Edm.{edm_type}": ("long_value", integer)
        for edm_type in ("Int16", "Int32", "Int64", "Byte", "SByte")
    }
    type_mapping |= {
        "Edm.Decimal": ("decimal_value", money),
        "Edm.Boolean": ("bool_value", boolean),
    }
    specs = {
        spec["table_name"]: spec
        for spec in reversed(landed.table("sync_tables"))
        if spec["source_name"] == "hr"
    }
    for entity, spec in specs.items():
        field_types = {
            field["name"]: field["type"] for field in spec["field_list"] or []
        }
        cursor = next(
            (
                name
                for name in (
                    "lastModifiedDateTime",
                    "lastModifiedDate",
                    "lastModifiedOn",
                )
                if name in field_types
            ),
            None,
        )
        rows = []
        for _, record in (
            landed.records("hr", entity) if cursor else landed.listing("hr", entity)
        ):
            key = [
                _odata_text(record.get(name)) for name in spec["primary_keys"] or [None]
            ]
            if None not in key:
                rows.append(
                    {
                        "key": "|".join(key),
                        "order": _odata_text(record.get(cursor)) if cursor else 0,
                        "record": record,
                    }
                )
        for row in latest(rows, "key", "order"):
            for name, edm_type in field_types.items():
                value_column, convert = type_mapping.get(
                    edm_type, ("text_value", _odata_text)
                )
                null_values = dict.fromkeys(
                    ("text_value", "long_value", "decimal_value", "bool_value")
                )
                yield {
                    "entity": entity,
                    "record_key": row["key"],
                    "field_name": name,
                    **null_values,
                    value_column: convert(row["record"].get(name)),
                }


def hr_picklist_distinct(landed):
    rows = (
        pick(record, text, "id", "status", external_code="externalCode")
        | pick(record, integer, sort_order="sortOrder")
        for _, record in landed.listing("hr", "PicklistOption")
    )
    return last_landed(rows, "id status external_code sort_order", required="")
