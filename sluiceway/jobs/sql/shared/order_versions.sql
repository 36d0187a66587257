counting AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY is_delete DESC, change_id DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
    FROM counting
    QUALIFY NOT is_delete
)
