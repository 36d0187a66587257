"""Social advertising source: accounts, campaign groups, campaigns, creatives and their daily metrics.

The API returns the same field under several names, so every table also stores the raw record.
"""

from __future__ import annotations

from sluiceway.functions import text
from sluiceway.functions.json import Json
from sluiceway.functions.sql import first_non_empty
from sluiceway.operators.conform import Converter, FieldReader, MappingRules
from sluiceway.plans.readers import as_json, computed, first_of, first_non_empty_text
from sluiceway.plans.service import Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.pages import BODY, Envelope

_RULES = MappingRules(
    {
        "account": first_non_empty_text("account", "accountUrn", "sponsoredAccount"),
        "campaign_group": first_non_empty_text("campaignGroup", "campaignGroupUrn"),
        "campaign": first_non_empty_text("campaign", "campaignUrn"),
        "reference": first_non_empty_text("reference", "referenceEntity"),
        "objective_type": "objectiveType",
        "run_schedule": as_json("runSchedule"),
        "last_modified_at": first_of(
            "changeAuditStamps.lastModified.time", "changeAuditStamps.created.time"
        ),
        "raw_json": as_json(),
    }
)

_PARENT_COLUMNS = "account string, campaign_group string, campaign string"


def _entity_table(name: str, columns: str, rules: MappingRules = _RULES) -> SourceTable:
    columns = f"id string, name string, status string, {columns}, last_modified_at bigint, raw_json string"
    return SourceTable(name, columns, ("id",), rules=rules)


def _read_date(record: Json, _convert: Converter) -> str:
    """Read the date from ``dateRange.start``, falling back to the requested date if it is missing or invalid."""
    date_parts = ", ".join(
        record.at(f"dateRange.start.{part}").integer()
        for part in ("year", "month", "day")
    )
    record_date = text.to_date(f"format_string('%04d-%d-%d', {date_parts})")
    return f"coalesce({record_date}, {text.to_date(text.path_segment('_scope', 1))})"


def _read_pivot_value(record: Json, _convert: Converter) -> str:
    entities = (
        record[name] for name in ("creative", "campaign", "campaignGroup", "account")
    )
    candidates = (record["pivotValue"], record["pivotValues"].first(), *entities)
    return f"coalesce({first_non_empty(*(candidate.text() for candidate in candidates))}, '')"


def _count(key: str) -> FieldReader:
    """Build a reader that accepts JSON integers and digit-only strings. Fractions and signed strings become null."""

    def read(record: Json, convert: Converter) -> str:
        value = record[key]
        all_digits = text.matches(value.string(), r"\d+")
        return f"CASE WHEN {all_digits} OR schema_of_variant({value.variant()}) = 'BIGINT' THEN {convert(value)} END"

    return read


# Pages are requested with the scope ``<pivot>/<day>``. Re-ingesting a day overwrites its metrics.
DAILY_ANALYTICS = SourceTable(
    "daily_analytics",
    f"""date date, pivot string, pivot_value string, {_PARENT_COLUMNS}, creative string, impressions bigint, clicks bigint,
    spend_local string, raw_json string""",
    ("date", "pivot", "pivot_value"),
    mode=Mode.CDC,
    endpoint="analytics",
    rules=_RULES.with_sources(
        {
            "date": _read_date,
            "pivot": computed(first_non_empty(text.path_segment("_scope", 0))),
            "pivot_value": _read_pivot_value,
            "impressions": _count("impressions"),
            "clicks": _count("clicks"),
            "spend_local": "costInLocalCurrency",
        }
    ),
    split_by="pivot",
)

# Table definitions, with schemas based on the API response fields.
SERVICE = Service(
    "social_ads",
    Envelope(BODY["elements"].elements()),
    [
        _entity_table(
            "ad_accounts",
            "currency string, type string, reference string",
            _RULES.with_sources(
                {"name": first_non_empty_text("name", "localizedName", "accountName")}
            ),
        ),
        _entity_table("campaign_groups", f"{_PARENT_COLUMNS}, run_schedule string"),
        _entity_table("campaigns", f"{_PARENT_COLUMNS}, objective_type string"),
        _entity_table("creatives", f"{_PARENT_COLUMNS}, type string"),
        DAILY_ANALYTICS,
    ],
)
