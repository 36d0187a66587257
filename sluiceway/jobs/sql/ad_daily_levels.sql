WITH newest AS (
    SELECT *, if(regexp_full_match(spend_local, '-?[0-9]+(\.[0-9]+)?'), try_cast(spend_local AS decimal(28, 4)), 0) AS spend
    FROM ad_stats
    QUALIFY row_number() OVER (PARTITION BY creative_id, stat_date ORDER BY fetched_at DESC) = 1
),
levels AS (
    SELECT
        *,
        unnest(['ACCOUNT', 'CAMPAIGN_GROUP', 'CAMPAIGN', 'CREATIVE']) AS pivot_level,
        unnest([account_id, campaign_group_id, campaign_id, creative_id]) AS pivot_id
    FROM newest
)
SELECT
    stat_date,
    pivot_level,
    pivot_id,
    CAST(coalesce(sum(impressions), 0) AS bigint) AS impressions,
    CAST(coalesce(sum(click_count), 0) AS bigint) AS click_count,
    CAST(coalesce(sum(spend), 0) AS decimal(28, 4)) AS spend
FROM levels
GROUP BY ALL
