import csv
import io
import re

from tests.models.landed import last_landed, latest
from tests.models.values import (
    as_json,
    at,
    boolean,
    day,
    double,
    each,
    first_non_empty,
    first_non_null,
    integer,
    loads,
    pick,
    piece,
    date_or_none,
    text,
    timestamp,
)

_EVENT_PROPERTIES = """time distinct_id $browser $browser_version $city $current_url $device_id $initial_referrer
    $initial_referring_domain $lib_version $mp_api_endpoint $mp_api_timestamp_ms $os $region $screen_height
    $screen_width mp_country_code mp_lib mp_processing_time_ms mp_sent_by_lib_version""".split()
_PROFILE_PROPERTIES = """$first_name $last_name $email $created $last_seen $name $phone $city $region $country_code
    $timezone $browser $os""".split()


def retail_ads_sync(landed):
    fields_by_endpoint = {
        "campaigns": ("campaignId", "name", "budget"),
        "adGroups": ("adGroupId", "name", "defaultBid"),
        "keywords": ("keywordId", "keywordText", "bid"),
    }
    rows = (
        {
            "endpoint": endpoint,
            "profile_id": integer(page["parent_path"]),
            "amount": double(record.get(amount_field)),
        }
        | pick(
            record,
            integer,
            id=id_field,
            campaign_id="campaignId",
            last_update_time="lastUpdateTime",
        )
        | pick(record, text, "state", name=name_field)
        for endpoint, (id_field, name_field, amount_field) in fields_by_endpoint.items()
        for page, record in landed.records("retail_ads", endpoint)
    )
    return latest(rows, "endpoint id", "last_update_time")


def social_ads_entities_sync(landed):
    rows = (
        {
            "endpoint": endpoint,
            **pick(record, text, "id", "name", "status"),
            "account": first_non_empty(
                *map(record.get, ("account", "accountUrn", "sponsoredAccount"))
            ),
            "campaign_group": first_non_empty(
                *map(record.get, ("campaignGroup", "campaignGroupUrn"))
            ),
            "campaign": first_non_empty(*map(record.get, ("campaign", "campaignUrn"))),
            "last_modified_at": first_non_null(
                *(
                    integer(at(record, f"changeAuditStamps.{stamp}.time"))
                    for stamp in ("lastModified", "created")
                )
            ),
            "raw_json": as_json(record),
        }
        for endpoint in ("campaign_groups", "campaigns", "creatives")
        for _, record in landed.listing("social_ads", endpoint)
    )
    return last_landed(rows, "endpoint id")


def social_ads_daily_sync(landed):
    def parse_count(value):
        return (
            int(value)
            if type(value) is int or (isinstance(value, str) and value.isdigit())
            else None
        )

    pivot_paths = (
        "pivotValue",
        "pivotValues.0",
        "creative",
        "campaign",
        "campaignGroup",
        "account",
    )
    rows = (
        {
            "stat_date": date_or_none(
                *(
                    integer(at(record, f"dateRange.start.{part}"))
                    for part in ("year", "month", "day")
                )
            )
            or day(piece(page["parent_path"], 1)),
            "pivot_level": piece(page["parent_path"], 0),
            "pivot_value": first_non_empty(*(at(record, path) for path in pivot_paths))
            or "",
            **pick(record, parse_count, "impressions", click_count="clicks"),
            "spend_local": text(record.get("costInLocalCurrency")),
        }
        for page, record in landed.records("social_ads", "analytics")
    )
    return last_landed(rows, "stat_date pivot_level pivot_value")


def attribution_reports_sync(landed):
    events = {}
    for file in landed.files("attribution_csv"):
        app_id, report = (piece(file["parent_path"], index) for index in (0, 1))
        lines = [
            line
            for line in csv.reader(
                io.StringIO(file["content"].decode("utf-8-sig", "replace"), newline="")
            )
            if line
        ]
        for line in lines[1:]:
            cells = {
                name.lower().replace(" ", "_"): cell or None
                for name, cell in zip(lines[0], line)
            }
            row = {"report": report, "app_id": app_id} | pick(
                cells, timestamp, "event_time", "install_time"
            )
            row |= pick(
                cells,
                text,
                "install_id",
                "event_name",
                "media_source",
                "campaign",
                "country_code",
                "event_value",
            )
            row |= pick(cells, double, "event_revenue") | pick(
                cells, boolean, "is_retargeting"
            )
            event_name_key = (
                row["event_name"] if (report or "").endswith("in_app_events") else ""
            )
            events[report, row["install_id"], row["event_time"], event_name_key] = row
    return [row for dedup_key, row in events.items() if None not in dedup_key]


def _custom_properties(properties, standard_keys):
    return {
        key: text(value)
        for key, value in properties.items()
        if key not in standard_keys
    }


def product_events_sync(landed):
    lines = (
        line
        for file in landed.files("events_jsonl")
        for line in file["content"].decode(errors="replace").split("\n")
    )
    rows = (
        {
            "event_name": text(event.get("event")),
            "custom_properties": _custom_properties(
                event["properties"], _EVENT_PROPERTIES
            ),
        }
        | pick(
            event["properties"],
            text,
            "distinct_id",
            insert_id="$insert_id",
            browser="$browser",
            city="$city",
            os="$os",
        )
        | pick(
            event["properties"],
            integer,
            event_time="time",
            browser_version="$browser_version",
            screen_width="$screen_width",
        )
        for event in map(loads, lines)
        if isinstance(at(event, "properties"), dict)
    )
    return latest(rows, "insert_id", "event_time")


def product_profiles_sync(landed):
    rows = (
        {
            "distinct_id": text(record.get("$distinct_id")),
            "custom_properties": _custom_properties(
                record["$properties"], _PROFILE_PROPERTIES
            ),
        }
        | pick(
            record["$properties"],
            text,
            email="$email",
            first_name="$first_name",
            city="$city",
            os="$os",
        )
        | pick(
            record["$properties"], timestamp, last_seen="$last_seen", created="$created"
        )
        for _, record in landed.records("product", "engage")
        if isinstance(record.get("$properties"), dict)
    )
    return latest(rows, "distinct_id", "last_seen")


def product_cohort_members(landed):
    cohort_rows = (
        {
            "cohort_id": integer(record.get("id")),
            "cohort_name": text(record.get("name")),
        }
        for _, record in landed.listing("product", "cohorts")
    )
    cohorts = {
        str(cohort["cohort_id"]): cohort
        for cohort in last_landed(cohort_rows, "cohort_id")
    }
    rows = (
        cohorts[page["parent_path"]]
        | {"distinct_id": first_non_empty(record.get("$distinct_id"))}
        for page, record in landed.listing("product", "cohort_members")
        if page["parent_path"] in cohorts
    )
    return last_landed(rows, "cohort_id distinct_id")


def web_report_sync(landed):
    def parse_integer(value):
        return int(value) if re.fullmatch(r" *[+-]?\d+ *", value or "") else None

    rows = []
    for page, record in landed.records("web_report", "report"):
        cells = {}
        for column_type in ("dimension", "metric"):
            names = each(page["body"].get(f"{column_type}Headers"), "name", text)
            values = each(record.get(f"{column_type}Values"), "value", text)
            cells.update(zip(names or [], values or []))
        match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)", cells.get("date") or "")
        rows.append(
            {
                "property_id": page["parent_path"],
                "report_date": match and date_or_none(*map(int, match.groups())),
            }
            | pick(cells, text, "city", device_category="deviceCategory")
            | pick(cells, parse_integer, "sessions", load_time="loadTime")
            | pick(
                cells,
                double,
                engagement_rate="engagementRate",
                total_revenue="totalRevenue",
            )
        )
    return last_landed(
        rows, "property_id report_date city device_category", required="report_date"
    )
