WITH changes AS (
    SELECT *, landed_at < TIMESTAMPTZ '2025-03-25 00:00:00+00' AS is_old
    FROM order_changes
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
),
winners AS (
    SELECT
        order_id,
        max({'at': updated_at, 'gone': is_delete, 'id': change_id}) FILTER (is_old) AS was,
        max({'at': updated_at, 'gone': is_delete, 'id': change_id}) AS now
    FROM changes
    GROUP BY order_id
    HAVING bool_or(NOT is_old)
)
SELECT
    order_id,
    CASE
        WHEN coalesce(was.gone, true) AND NOT now.gone THEN 'insert'
        WHEN NOT was.gone AND now.gone THEN 'delete'
        WHEN NOT was.gone AND was.id <> now.id THEN 'update'
        ELSE 'none'
    END AS action,
    was.id AS old_change_id,
    now.id AS new_change_id
FROM winners
