"""Jobs for advertising, attribution and product analytics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.functions.text import to_plain_number
from sluiceway.jobs.support import union_synced_tables
from sluiceway.operators.reshape import aggregate, union_with_source, union_all
from sluiceway.packs import attribution, product, retail_ads, social_ads, web_report
from sluiceway.session import cached, run_concurrently, new_work_folder
from sluiceway.sources.landing import Landing
from sluiceway.tables import Table

# Maps each retail endpoint to (table name, ID column, name column, amount column).
_RETAIL_ENTITIES = {
    "campaigns": ("sponsored_product_campaigns", "campaignId", "name", "budget"),
    "adGroups": ("sponsored_product_ad_groups", "adGroupId", "name", "defaultBid"),
    "keywords": ("sponsored_product_keywords", "keywordId", "keywordText", "bid"),
}

_AD_LEVELS = {
    "ACCOUNT": "account_id",
    "CAMPAIGN_GROUP": "campaign_group_id",
    "CAMPAIGN": "campaign_id",
    "CREATIVE": "creative_id",
}


def retail_ads_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the campaigns, ad groups and keywords of all advertiser profiles into current-state tables."""
    sync = retail_ads.SERVICE.sync(
        Landing(spark, data_dir),
        out,
        *(entity[0] for entity in _RETAIL_ENTITIES.values()),
    )

    def normalize_entity(
        table_name: str, id_column: str, name_column: str, amount_column: str
    ) -> DataFrame:
        return sync.read(table_name).selectExpr(
            f"{id_column} AS id",
            "profileId AS profile_id",
            "campaignId AS campaign_id",
            f"{name_column} AS name",
            "state",
            f"{amount_column} AS amount",
            "lastUpdateTime AS last_update_time",
        )

    return union_with_source(
        {
            endpoint: normalize_entity(*entity)
            for endpoint, entity in _RETAIL_ENTITIES.items()
        },
        "endpoint",
    )


def social_ads_entities_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot campaign groups, campaigns and creatives, mapping field aliases to common column names."""
    table_names = ("campaign_groups", "campaigns", "creatives")
    sync = social_ads.SERVICE.sync(Landing(spark, data_dir), out, *table_names)
    columns = [
        "id",
        "name",
        "status",
        "account",
        "campaign_group",
        "campaign",
        "last_modified_at",
        "raw_json",
    ]
    return union_synced_tables(sync, {name: name for name in table_names}, columns)


def social_ads_daily_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync daily ad metrics into one table per pivot level; refetching a day overwrites its metrics."""
    daily_df = social_ads.SERVICE.sync(
        Landing(spark, data_dir), out, "daily_analytics"
    ).read("daily_analytics")
    return daily_df.selectExpr(
        "date AS stat_date",
        "pivot AS pivot_level",
        "pivot_value",
        "impressions",
        "clicks AS click_count",
        "spend_local",
    )


def ad_daily_levels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Roll up daily impressions, clicks and spend into account, campaign group, campaign and creative tables."""
    metric_types = {
        "impressions": "bigint",
        "click_count": "bigint",
        "spend": "decimal(28, 4)",
    }
    spend_expr = f"{to_plain_number('spend_local', metric_types['spend'])} AS spend"
    stats_df = Landing(spark, data_dir).read("ad_stats").selectExpr("*", spend_expr)
    value_columns = [
        name for name in (*_AD_LEVELS.values(), *metric_types) if name != "creative_id"
    ]
    latest_df = aggregate(
        stats_df,
        ["creative_id", "stat_date"],
        {name: f"max_by({name}, fetched_at)" for name in value_columns},
    )
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {sql_type})"
        for name, sql_type in metric_types.items()
    }
    output_dir = out or new_work_folder(spark, "ad-daily")

    def write_level(level: str, id_column: str) -> DataFrame:
        table = Table(spark, f"{output_dir}/{level.lower()}")
        group_keys = [
            "stat_date",
            f"{literal(level)} AS pivot_level",
            f"{id_column} AS pivot_id",
        ]
        table.replace(aggregate(latest_df, group_keys, sum_exprs))
        return table.read()

    with cached(latest_df):
        return union_all(
            run_concurrently(
                spark, (partial(write_level, *level) for level in _AD_LEVELS.items())
            )
        )


def attribution_reports_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load overlapping CSV exports from multiple apps into keyed install, in-app event and uninstall tables."""
    reports_df = attribution.SERVICE.sync(
        Landing(spark, data_dir), out, "reports"
    ).read("reports")
    columns = [
        "report",
        "install_id",
        "event_time",
        "event_name",
        "app_id",
        "install_time",
        "media_source",
        "campaign",
    ]
    return reports_df.select(
        *columns, "country_code", "event_value", "event_revenue", "is_retargeting"
    )


def product_events_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream JSON Lines event exports into a deduplicated table, separating standard and custom properties."""
    events_df = product.SERVICE.sync(Landing(spark, data_dir), out, "events").read(
        "events"
    )
    return events_df.selectExpr(
        "`$insert_id` AS insert_id",
        "event AS event_name",
        "properties.time AS event_time",
        "properties.distinct_id",
        *(
            f"properties.`${name}` AS {name}"
            for name in ("browser", "browser_version", "city", "os", "screen_width")
        ),
        "properties.custom_properties",
    )


def product_profiles_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync user profiles, sequenced by their nested last-seen timestamp, with custom properties in a map."""
    profiles_df = product.SERVICE.sync(Landing(spark, data_dir), out, "engage").read(
        "engage"
    )
    standard_properties = ("last_seen", "email", "first_name", "city", "os", "created")
    return profiles_df.selectExpr(
        "`$distinct_id` AS distinct_id",
        *(f"`$properties`.`${name}` AS {name}" for name in standard_properties),
        "`$properties`.custom_properties",
    )


def product_cohort_members(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot user membership for each listed cohort."""
    return product.SERVICE.sync(
        Landing(spark, data_dir), out, "cohorts", "cohort_members"
    ).read("cohort_members")


def web_report_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Consolidate positional report rows from all web properties into one typed table, overwriting restated days."""
    landing = Landing(spark, data_dir)
    metric_types = {
        "sessions": "TYPE_INTEGER",
        "loadTime": "TYPE_MILLISECONDS",
        "engagementRate": "TYPE_FLOAT",
        "totalRevenue": "TYPE_CURRENCY",
    }
    table = web_report.report_table(
        "report", ["date", "city", "deviceCategory"], metric_types
    )
    report_df = web_report.SERVICE.sync(landing, out, table, run_by_run=True).read(
        "report"
    )
    return report_df.selectExpr(
        "property_id",
        "date AS report_date",
        "city",
        "deviceCategory AS device_category",
        "bigint(sessions) AS sessions",
        "bigint(loadTime) AS load_time",
        "double(engagementRate) AS engagement_rate",
        "double(totalRevenue) AS total_revenue",
    )
