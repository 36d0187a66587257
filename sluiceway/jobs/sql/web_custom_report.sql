WITH @sessionized_hits
SELECT
    property_id,
    country,
    browser,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT session_id) AS sessions,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    sessions / active_users AS sessions_per_user,
    page_views / sessions AS views_per_session
FROM sessionized
WHERE device_category IN ('mobile', 'tablet')
GROUP BY property_id, country, browser
HAVING active_users >= 2
