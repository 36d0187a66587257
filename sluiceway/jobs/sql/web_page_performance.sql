WITH @sessionized_hits,
visits AS (
    SELECT property_id, report_date, page_path, page_title, session_id, session_seconds, engaged,
        count(*) FILTER (event_name = 'page_view') AS views
    FROM sessionized
    GROUP BY ALL
)
SELECT
    property_id,
    report_date,
    page_path,
    page_title,
    CAST(sum(views) AS bigint) AS page_views,
    avg(session_seconds) AS avg_session_seconds,
    avg(CAST(NOT engaged AS int)) AS bounce_rate
FROM visits
GROUP BY ALL
