WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    audience,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT hit_id) FILTER (is_key_event) AS key_events
FROM (SELECT *, unnest(audiences) AS audience FROM sessionized)
WHERE audience IS NOT NULL
GROUP BY ALL
