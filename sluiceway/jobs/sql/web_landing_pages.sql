WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    landing_page,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_new) AS new_users,
    count(*) FILTER (is_key_event) AS key_events,
    CAST(coalesce(sum(revenue), 0) AS decimal(22, 2)) AS total_revenue
FROM sessionized
GROUP BY ALL
