"""Product analytics: events from JSON-lines exports, user profiles, and cohorts with their members.

Standard properties become typed fields; all others are kept as text in ``custom_properties``.
"""

from __future__ import annotations

from collections.abc import Mapping

from sluiceway.functions.sql import sql_lambda, is_in, quote
from sluiceway.operators.conform import FieldReader, MappingRules
from sluiceway.plans.readers import (
    computed,
    first_non_empty_text,
    make_parent_join,
    raw_json_map,
)
from sluiceway.plans.service import Export, Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.exports import jsonl_records
from sluiceway.sources.pages import BODY, Envelope
from sluiceway.sources.records import RECORD

# The standard properties of an event and of a profile, with their types.
EVENT_PROPERTIES = {
    "time": "bigint",
    "distinct_id": "string",
    "$browser": "string",
    "$browser_version": "bigint",
    "$city": "string",
    "$current_url": "string",
    "$device_id": "string",
    "$initial_referrer": "string",
    "$initial_referring_domain": "string",
    "$lib_version": "string",
    "$mp_api_endpoint": "string",
    "$mp_api_timestamp_ms": "bigint",
    "$os": "string",
    "$region": "string",
    "$screen_height": "bigint",
    "$screen_width": "bigint",
    "mp_country_code": "string",
    "mp_lib": "string",
    "mp_processing_time_ms": "bigint",
    "mp_sent_by_lib_version": "string",
}
PROFILE_PROPERTIES = {
    "$first_name": "string",
    "$last_name": "string",
    "$email": "string",
    "$created": "timestamp",
    "$last_seen": "timestamp",
    "$name": "string",
    "$phone": "string",
    "$city": "string",
    "$region": "string",
    "$country_code": "string",
    "$timezone": "string",
    "$browser": "string",
    "$os": "string",
}


def _properties_ddl(standard: Mapping[str, str]) -> str:
    fields = ", ".join(
        f"{quote(name)} {sql_type}" for name, sql_type in standard.items()
    )
    return f"struct<{fields}, custom_properties map<string, string>>"


def _custom_properties_reader(standard: Mapping[str, str], key: str) -> FieldReader:
    is_custom = sql_lambda(lambda name, _: f"NOT {is_in(name, standard)}", 2)
    return computed(f"map_filter({raw_json_map(RECORD, key)}, {is_custom})")


EVENTS = SourceTable(
    "events",
    f"event string, `$insert_id` string, properties {_properties_ddl(EVENT_PROPERTIES)}, loaded_at timestamp",
    ("$insert_id",),
    "properties.time",
    endpoint="events_jsonl",
    rules=MappingRules(
        {
            "$insert_id": "properties.$insert_id",
            "custom_properties": _custom_properties_reader(
                EVENT_PROPERTIES, "properties"
            ),
            "loaded_at": computed("current_timestamp()"),
        }
    ),
)

# The service's tables, each with the fields that its API returns.
SERVICE = Service(
    "product",
    Envelope(
        BODY["results"].elements(),
        lists={"cohorts": f"coalesce({BODY['cohorts'].elements()}, {BODY.elements()})"},
        texts="IF(endpoint = 'engage', from_json(body, 'results array<string>').results, NULL)",
    ),
    [
        SourceTable(
            "engage",
            f"`$distinct_id` string, `$properties` {_properties_ddl(PROFILE_PROPERTIES)}",
            ("$distinct_id",),
            "$properties.$last_seen",
            rules=MappingRules(
                {
                    "custom_properties": _custom_properties_reader(
                        PROFILE_PROPERTIES, "$properties"
                    )
                }
            ),
        ),
        SourceTable(
            "cohorts",
            """id bigint, name string, description string, count bigint, is_visible boolean, is_dynamic boolean,
            created timestamp, project_id bigint""",
            ("id",),
        ),
        SourceTable(
            "cohort_members",
            "cohort_id bigint, distinct_id string, cohort_name string",
            ("cohort_id", "distinct_id"),
            rules=MappingRules({"distinct_id": first_non_empty_text("$distinct_id")}),
            parents={
                "cohorts": make_parent_join(
                    {"_scope": "string(id)"}, {"cohort_id": "id", "cohort_name": "name"}
                )
            },
        ),
    ],
    exports=[Export(EVENTS, jsonl_records)],
)
