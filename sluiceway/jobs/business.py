"""Jobs for systems whose schemas come from a field catalogue: the CRM, the sales desk and HR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from sluiceway.functions.fields import Field
from sluiceway.functions.sql import literal, quote, struct
from sluiceway.operators.conform import as_schema
from sluiceway.operators.reshape import union_all
from sluiceway.packs import crm, hr, salesdesk
from sluiceway.plans import catalog
from sluiceway.plans.table import SourceTable
from sluiceway.session import empty_frame
from sluiceway.sources.landing import Landing

# Standard output fields for each job, mapped to their source type names.
_DEAL_FIELDS = {
    "dealname": "string",
    "amount": "number",
    "dealstage": "enumeration",
    "closedate": "datetime",
    "is_won": "bool",
    "territory": "string",
}
_CONTACT_FIELDS = {
    "email": "string",
    "lastname": "string",
    "visits": "number",
    "opted_out": "bool",
}
_LEAD_FIELDS = {
    "Modified_Time": "datetime",
    "Last_Name": "text",
    "Email": "email",
    "Lead_Status": "picklist",
    "Annual_Revenue": "currency",
    "No_of_Employees": "integer",
    "Interests": "multiselectpicklist",
    "Email_Opt_Out": "boolean",
    "Owner": "ownerlookup",
    "Tag": "jsonarray",
}
_PICKLIST_OPTION_FIELDS = {
    "id": "Edm.String",
    "externalCode": "Edm.String",
    "status": "Edm.String",
    "sortOrder": "Edm.Int32",
}

_VALUE_COLUMNS = "text_value string, long_value bigint, decimal_value decimal(18, 2), bool_value boolean"


def crm_deals_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync deals and their association ids using the CRM catalogue schema, treating archived deals as deletes."""
    landing = Landing(spark, data_dir)
    fields = _get_catalog_fields(landing, "crm", "deals", _DEAL_FIELDS)
    deals = crm.SERVICE.sync(
        landing, out, crm.object_table("deals", fields), run_by_run=True
    ).read("deals")
    return deals.selectExpr(
        "id",
        "updatedAt AS updated_at",
        *_standard_column_exprs(
            _DEAL_FIELDS, fields, crm.PROPERTY_TYPES, "properties."
        ),
        "contacts AS contact_ids",
        "companies AS company_ids",
        "tickets AS ticket_ids",
    )


def crm_contacts_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history for CRM contacts; archiving a contact closes its latest version."""
    landing = Landing(spark, data_dir)
    fields = _get_catalog_fields(landing, "crm", "contacts", _CONTACT_FIELDS)
    versions = crm.SERVICE.sync(
        landing, out, crm.object_table("contacts", fields, history=True)
    ).read("contacts")
    property_exprs = _standard_column_exprs(
        _CONTACT_FIELDS, fields, crm.PROPERTY_TYPES, "properties."
    )
    return versions.selectExpr("id", "valid_from", "valid_to", *property_exprs)


def salesdesk_leads_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the discovered leads module, with lookups, multi-selects and JSON fields, and apply its deletes."""
    landing = Landing(spark, data_dir)
    fields = _get_catalog_fields(landing, "salesdesk", "Leads", _LEAD_FIELDS)
    sync = salesdesk.SERVICE.sync(
        landing, out, salesdesk.module_table("Leads", fields), run_by_run=True
    )
    leads = sync.read("Leads").selectExpr(
        "id", *_standard_column_exprs(_LEAD_FIELDS, fields, salesdesk.FIELD_TYPES)
    )
    rename_exprs = (
        f"{name} AS {name.lower()}"
        for name in _LEAD_FIELDS
        if name not in ("Owner", "Tag")
    )
    return leads.selectExpr(
        "id",
        *rename_exprs,
        "Owner.id AS owner_id",
        "Owner.name AS owner_name",
        "Tag AS tag_json",
    )


def salesdesk_campaign_leads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the many-to-many junction table between campaigns and leads."""
    campaign_leads = salesdesk.SERVICE.sync(
        Landing(spark, data_dir), out, "Campaigns_Leads"
    ).read("Campaigns_Leads")
    return campaign_leads.selectExpr(
        "_parent_id AS parent_id",
        "id",
        "_junction_id AS junction_id",
        "_parent_module AS parent_module",
        "Last_Name AS last_name",
        "Lead_Status AS lead_status",
    )


def salesdesk_quote_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the line items nested in quotes as a child table."""
    items = salesdesk.SERVICE.sync(Landing(spark, data_dir), out, "Quoted_Items").read(
        "Quoted_Items"
    )
    return items.selectExpr(
        "_parent_id AS parent_id",
        "item_position",
        "_parent_module AS parent_module",
        "id",
        "Product_Name.id AS product_id",
        "Product_Name.name AS product_name",
        *(
            f"{name} AS {name.lower()}"
            for name in ("Quantity", "List_Price", "Net_Total")
        ),
    )


def hr_entities_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync each catalogued OData entity set to a typed table and return their union, unpivoted to one row per field."""
    landing = Landing(spark, data_dir)
    tables, field_names_by_table = [], {}
    for name, config in catalog.get_configs_by_table(
        landing.read("sync_tables"), "hr"
    ).items():
        fields, keys = catalog.get_fields(config), config.primary_keys
        if fields and keys and None not in keys:
            tables.append(hr.entity_table(name, fields, keys, hr.EXACT_TYPES))
            field_names_by_table[name] = [field.name for field in fields]
    sync = hr.SERVICE.sync(landing, out, *tables)
    unpivoted_dfs = [
        _unpivot_fields(sync.read(table.name), table, field_names_by_table[table.name])
        for table in tables
    ]
    empty_df = empty_frame(
        spark, f"entity string, record_key string, field_name string, {_VALUE_COLUMNS}"
    )
    return union_all([empty_df, *unpivoted_dfs])


def hr_picklist_distinct(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the picklist options, dropping only the exact duplicate rows that the service returns."""
    table = hr.entity_table(
        "PicklistOption",
        [Field(*entry) for entry in _PICKLIST_OPTION_FIELDS.items()],
        keys=(),
    )
    options = hr.SERVICE.sync(Landing(spark, data_dir), out, table).read(table.name)
    return options.toDF("id", "external_code", "status", "sort_order")


def _get_catalog_fields(
    landing: Landing, source_name: str, table_name: str, standard_fields: dict[str, str]
) -> list[Field]:
    """Return a table's fields from the catalogue, falling back to ``standard_fields`` if none are defined."""
    config = catalog.get_configs_by_table(landing.read("sync_tables"), source_name).get(
        table_name
    )
    return catalog.get_fields(config) or [
        Field(*entry) for entry in standard_fields.items()
    ]


def _standard_column_exprs(
    standard_fields: dict[str, str],
    fields: list[Field],
    type_mapping: dict[str, str],
    prefix: str = "",
) -> list[str]:
    """Build select expressions for ``standard_fields``, using typed nulls for those missing from the catalogue."""
    catalog_field_names = {field.name for field in fields}
    return [
        (
            prefix + name
            if name in catalog_field_names
            else f"CAST(NULL AS {type_mapping.get(source_type, 'string')}) AS {name}"
        )
        for name, source_type in standard_fields.items()
    ]


def _unpivot_fields(
    df: DataFrame, table: SourceTable, field_names: list[str]
) -> DataFrame:
    def build_field_struct(column: StructField) -> str:
        values = {"field_name": literal(column.name)}
        for value_column in as_schema(_VALUE_COLUMNS):
            value = (
                quote(column.name)
                if value_column.dataType == column.dataType
                else "NULL"
            )
            values[value_column.name] = (
                f"CAST({value} AS {value_column.dataType.simpleString()})"
            )
        return struct(values)

    key_parts = ", ".join(f"string({quote(name)})" for name in table.keys)
    id_exprs = [
        f"{literal(table.name)} AS entity",
        f"concat_ws('|', {key_parts}) AS record_key",
    ]
    field_structs = ", ".join(
        build_field_struct(column)
        for column in table.schema
        if column.name in field_names
    )
    return df.selectExpr(*id_exprs, f"inline(array({field_structs}))")
