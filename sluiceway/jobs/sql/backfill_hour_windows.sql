WITH slices AS (
    SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_hours(n) AS window_start, window_start + to_hours(1) AS window_end
    FROM range(744) AS hours(n)
)
SELECT
    window_start,
    window_end,
    count(DISTINCT change_id) AS change_count,
    count(DISTINCT change_id) FILTER (is_delete) AS delete_count,
    count(DISTINCT order_id) AS order_count,
    max(updated_at) AS max_updated_at
FROM slices LEFT JOIN order_changes ON updated_at > window_start AND updated_at <= window_end
GROUP BY ALL
