WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    session_source,
    session_medium,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_new) AS new_users,
    count(DISTINCT session_id) FILTER (engaged) / count(DISTINCT session_id) AS engagement_rate
FROM sessionized
GROUP BY ALL
