WITH batch AS (
    SELECT *
    FROM (SELECT DISTINCT change_id, order_id, updated_at, is_delete FROM order_changes)
    WHERE updated_at > TIMESTAMPTZ '2025-03-20 00:00:00+00'
    QUALIFY rank() OVER (ORDER BY updated_at) <= 200
)
SELECT *, max(updated_at) OVER () AS next_cursor FROM batch
