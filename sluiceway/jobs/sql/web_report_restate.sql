WITH @sessionized_hits,
seen AS (
    SELECT *, report_date = min(report_date) OVER (PARTITION BY run_no, property_id, user_id) AS is_new
    FROM (SELECT *, CAST(unnest([1, 2]) AS bigint) AS run_no FROM hits)
    WHERE user_id IS NOT NULL AND (run_no = 2 OR received_at < TIMESTAMPTZ '2025-03-25 00:00:00+00')
)
SELECT
    property_id,
    report_date,
    country,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_new) AS new_users,
    count(*) AS event_count,
    run_no
FROM seen
WHERE run_no = if(report_date < (SELECT max(report_date) - 3 FROM seen WHERE run_no = 1), 1, 2)
GROUP BY ALL
