SELECT DISTINCT
    change_id,
    order_id,
    updated_at,
    is_delete,
    CASE
        WHEN updated_at > TIMESTAMPTZ '2025-03-20 00:00:00+00' THEN 'strict'
        WHEN updated_at = TIMESTAMPTZ '2025-03-20 00:00:00+00' THEN 'inclusive'
        ELSE 'lookback'
    END AS read_by
FROM order_changes
WHERE updated_at BETWEEN TIMESTAMPTZ '2025-03-19 23:55:00+00' AND TIMESTAMPTZ '2025-03-27 00:00:00+00'
