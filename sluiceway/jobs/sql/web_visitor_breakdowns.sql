WITH @sessionized_hits,
by_report AS (
    SELECT
        *,
        unnest(['device_breakdown', 'tech_details', 'demographic_details', 'user_retention']) AS report,
        unnest([device_category, browser, lang, if(is_new, 'new', 'returning')]) AS dim1,
        unnest([browser, operating_system, country, NULL]) AS dim2
    FROM sessionized
)
SELECT
    report,
    property_id,
    report_date,
    dim1,
    dim2,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_new) AS new_users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (engaged) AS engaged_sessions,
    engaged_sessions / sessions AS engagement_rate
FROM by_report
GROUP BY report, property_id, report_date, dim1, dim2
