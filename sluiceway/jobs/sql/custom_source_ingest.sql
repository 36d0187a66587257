WITH counting AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND landed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY is_delete DESC, change_id DESC) = 1
)
SELECT
    order_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
    change_id,
    user_id,
    amount,
    status
FROM counting
QUALIFY NOT is_delete
