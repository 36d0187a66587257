WITH @sessionized_hits
SELECT
    property_id,
    user_id,
    session_start,
    max(ts) AS session_end,
    count(*) AS hit_count,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    landing_page,
    engaged
FROM sessionized
GROUP BY ALL
