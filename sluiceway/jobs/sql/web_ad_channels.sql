WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    channel_group,
    count(*) FILTER (is_key_event) AS key_events,
    CAST(coalesce(sum(ad_cost), 0) AS decimal(22, 2)) AS ad_cost,
    CAST(coalesce(sum(revenue), 0) AS decimal(22, 2)) AS total_revenue
FROM hits
GROUP BY ALL
