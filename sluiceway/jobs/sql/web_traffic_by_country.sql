WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    country,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_name = 'page_view') AS page_views
FROM sessionized
GROUP BY ALL
