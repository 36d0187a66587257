"""Retail advertising source: campaigns, ad groups, keywords, ads and targets for three ad products.

Pages are requested per advertiser profile, and the profile ID is added to every row. Timestamps are epoch milliseconds.
"""

from __future__ import annotations

from sluiceway.operators.conform import MappingRules
from sluiceway.plans.readers import from_scope
from sluiceway.plans.service import Service
from sluiceway.plans.table import SourceTable
from sluiceway.sources.pages import BODY, Envelope

_CAMPAIGN = """campaignId bigint, name string, budget double, budgetType string, state string, portfolioId bigint,
    startDate string, endDate string, servingStatus string"""
_AD_GROUP = (
    "adGroupId bigint, campaignId bigint, name string, state string, defaultBid double"
)
_KEYWORD = """keywordId bigint, adGroupId bigint, campaignId bigint, keywordText string, matchType string,
    state string, bid double"""
_AD = "adId bigint, campaignId bigint, adGroupId bigint, state string, servingStatus string"
_TARGET = """targetId bigint, campaignId bigint, adGroupId bigint, state string, bid double,
    targetingExpression array<struct<predicateType string, value string>>"""

_RULES = MappingRules({"profileId": from_scope()})


def _table(
    name: str,
    endpoint: str,
    columns: str,
    created: str | None = None,
    cursor: str | None = None,
) -> SourceTable:
    """Build a profile-scoped entity table, using the first column as the primary key."""
    timestamp_ddl = "".join(
        f", {column} bigint" for column in (created, cursor) if column
    )
    key = columns.split()[0]
    return SourceTable(
        name,
        f"{columns}, profileId bigint{timestamp_ddl}",
        (key,),
        cursor,
        endpoint=endpoint,
        rules=_RULES,
    )


def _sponsored_product_table(entity: str, endpoint: str, columns: str) -> SourceTable:
    return _table(
        f"sponsored_product_{entity}", endpoint, columns, "createTime", "lastUpdateTime"
    )


def _modified_time_table(name: str, endpoint: str, columns: str) -> SourceTable:
    return _table(name, endpoint, columns, "createdTime", "modifiedTime")


# Table definitions, with schemas based on the API response fields.
SERVICE = Service(
    "retail_ads",
    # The records array is named after the endpoint, without the ad product prefix.
    Envelope(
        BODY.lookup("substring_index(endpoint, '/', -1)").elements(),
        lists={"profiles": BODY.elements()},
    ),
    [
        SourceTable(
            "profiles",
            """profileId bigint, countryCode string, currencyCode string, dailyBudget double, timezone string,
            accountInfo struct<marketplaceStringId string, id string, type string, name string,
                validPaymentMethod boolean>,
            profileTypeFilter string""",
            ("profileId",),
        ),
        _table(
            "portfolios",
            "portfolios",
            "portfolioId bigint, name string, budget double, budgetCurrencyCode string, inBudget boolean, state string",
            "creationDate",
            "lastUpdatedDate",
        ),
        _sponsored_product_table(
            "campaigns",
            "campaigns",
            f"{_CAMPAIGN}, targetingType string, premiumBidAdjustment boolean, dynamicBidStrategy boolean",
        ),
        _sponsored_product_table("ad_groups", "adGroups", _AD_GROUP),
        _sponsored_product_table(
            "keywords",
            "keywords",
            f"{_KEYWORD}, nativeLanguageKeyword string, nativeLanguageMatchType string",
        ),
        _sponsored_product_table(
            "ads", "productAds", f"{_AD}, sku string, asin string, creativeId string"
        ),
        _sponsored_product_table(
            "targetings", "targets", f"{_TARGET}, creativeId string"
        ),
        _modified_time_table("sponsored_brands_campaigns", "sb/campaigns", _CAMPAIGN),
        _modified_time_table("sponsored_brands_ad_groups", "sb/adGroups", _AD_GROUP),
        _modified_time_table("sponsored_brands_keywords", "sb/keywords", _KEYWORD),
        _modified_time_table(
            "sponsored_brands_ads",
            "sb/ads",
            f"{_AD}, headline string, description string, asins array<string>",
        ),
        _table("sponsored_display_campaigns", "sd/campaigns", _CAMPAIGN),
        _modified_time_table("sponsored_display_ad_groups", "sd/adGroups", _AD_GROUP),
        _modified_time_table(
            "sponsored_display_product_ads",
            "sd/productAds",
            f"{_AD}, sku string, asin string",
        ),
        _modified_time_table("sponsored_display_targetings", "sd/targets", _TARGET),
        _table(
            "stores",
            "stores",
            "storeId string, name string, brandName string, websiteUrl string, storeType string, countryCode string",
        ),
        _modified_time_table(
            "store_assets",
            "assets",
            "assetId string, storeId string, assetType string, assetUrl string, name string",
        ),
        _modified_time_table(
            "brand_safety_profiles",
            "safetyProfiles",
            "safetyProfileId string, name string, description string, status string",
        ),
    ],
)
