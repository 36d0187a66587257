candidates AS (
    SELECT * FROM order_changes WHERE order_id IS NOT NULL AND updated_at <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
),
at_source AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, is_delete DESC, change_id DESC) = 1
        AND NOT is_delete
),
at_target AS (
    SELECT * FROM candidates
    WHERE landed_at <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, is_delete DESC, change_id DESC) = 1
        AND NOT is_delete
),
reconciled AS (
    SELECT
        order_id,
        CASE
            WHEN t.change_id IS NULL THEN 'missing'
            WHEN s.change_id IS NULL THEN 'undeleted'
            WHEN s.user_id IS DISTINCT FROM t.user_id OR s.amount IS DISTINCT FROM t.amount
                OR s.status IS DISTINCT FROM t.status THEN 'different'
            ELSE 'match'
        END AS outcome,
        s.updated_at AS source_updated_at,
        t.updated_at AS target_updated_at
    FROM at_source AS s FULL JOIN at_target AS t USING (order_id)
)
