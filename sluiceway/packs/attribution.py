"""Mobile attribution: overlapping CSV exports of installs, in-app events and uninstalls.

Files are downloaded per ``<app>/<report>``. Each report, paid or organic, is written to a separate table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from sluiceway.functions.json import Json
from sluiceway.functions.sql import first_non_empty, literal
from sluiceway.functions.text import path_segment
from sluiceway.operators.conform import Converter, MappingRules
from sluiceway.plans.readers import computed, first_of, from_scope
from sluiceway.plans.service import Export, Service
from sluiceway.plans.table import Mode, SourceTable
from sluiceway.sources.exports import csv_records
from sluiceway.sources.pages import BODY, Envelope

_REPORT = path_segment("_scope", 1)

# Install export columns, followed by the columns specific to the in-app event export.
_EXPORT_COLUMNS = """attributed_touch_type string, attributed_touch_time timestamp, install_time timestamp,
    event_time timestamp, event_name string, event_value string, event_revenue double, event_revenue_currency string,
    event_revenue_usd double, event_source string, is_receipt_validated boolean, af_prt string, media_source string,
    channel string, keywords string, campaign string, campaign_id string, adset string, adset_id string, ad string,
    ad_id string, ad_type string, site_id string, sub_site_id string, sub_param_1 string, sub_param_2 string,
    sub_param_3 string, sub_param_4 string, sub_param_5 string, cost_model string, cost_value double,
    cost_currency string, contributor_1_af_prt string, contributor_1_media_source string,
    contributor_1_campaign string, contributor_1_touch_type string, contributor_1_touch_time string,
    contributor_2_af_prt string, contributor_2_media_source string, contributor_2_campaign string,
    contributor_2_touch_type string, contributor_2_touch_time string, contributor_3_af_prt string,
    contributor_3_media_source string, contributor_3_campaign string, contributor_3_touch_type string,
    contributor_3_touch_time string, region string, country_code string, state string, city string,
    postal_code string, dma string, ip string, wifi boolean, operator string, carrier string, language string,
    install_id string, advertising_id string, idfa string, android_id string, customer_user_id string, imei string,
    idfv string, platform string, device_type string, device_model string, device_category string, os_version string,
    app_version string, sdk_version string, app_id string, app_name string, bundle_id string, is_retargeting boolean,
    retargeting_conversion_type string, af_siteid string, match_type string, attribution_lookback string,
    af_keywords string, http_referrer string, original_url string, user_agent string, is_primary_attribution boolean,
    af_revenue double, af_currency string, af_quantity bigint, af_content_id string, af_content_type string,
    af_price double"""


def _event_key(record: Json, _convert: Converter) -> str:
    """Return SQL for the event key: the event name for in-app events, otherwise an empty string.

    In-app events can share a timestamp, so the name is needed to distinguish them.
    """
    return (
        f"IF(endswith({_REPORT}, 'in_app_events'), {record['event_name'].text()}, '')"
    )


def reports_table(install_id: str = "install_id") -> SourceTable:
    """Define one table for all reports, split by report. ``install_id`` names the export's installation ID column.

    Events are deduplicated by keeping the most recently landed row.
    """
    return SourceTable(
        "reports",
        f"report string, event_key string, {_EXPORT_COLUMNS}",
        ("report", "install_id", "event_time", "event_key"),
        mode=Mode.CDC,
        endpoint="attribution_csv",
        rules=MappingRules(
            {
                "report": computed(first_non_empty(_REPORT)),
                "app_id": from_scope(0),
                "install_id": install_id,
                "event_key": _event_key,
            }
        ),
        split_by="report",
    )


def _single_report_table(name: str, options: Mapping[str, str]) -> SourceTable | None:
    """Define a standalone table for one report, or return None if the report is unknown.

    See :func:`reports_table` for the ``install_id`` option.
    """
    if name.removeprefix("organic_") not in (
        "installs",
        "in_app_events",
        "uninstall_events",
    ):
        return None
    table = reports_table(options.get("install_id", "install_id"))
    return replace(
        table,
        name=name,
        split_by=None,
        prepare=lambda df: df.filter(f"{_REPORT} = {literal(name)}"),
    )


# Table definitions, with schemas matching the API response fields.
SERVICE = Service(
    "attribution",
    Envelope(f"coalesce({BODY['data'].elements()}, {BODY.elements()})"),
    [
        SourceTable(
            "apps",
            """app_id string, app_name string, platform string, bundle_id string, time_zone string, currency string,
            status string""",
            ("app_id",),
            rules=MappingRules(
                {
                    "app_id": first_of("app_id", "id"),
                    "bundle_id": first_of("bundle_id", "id"),
                    "app_name": first_of("attributes.name", "app_name"),
                    **{
                        name: first_of(f"attributes.{name}", name)
                        for name in ("platform", "time_zone", "currency", "status")
                    },
                }
            ),
        )
    ],
    exports=[Export(reports_table(), csv_records)],
    declare=_single_report_table,
)
