WITH changes AS (
    SELECT 'orders' AS destination, change_id AS row_id, '' AS survey_id, order_id AS entity_id, status,
        landed_at AS valid_from, is_delete
    FROM order_changes
    UNION ALL
    SELECT 'responses', landing_id, survey_id, response_id, response_status, date_modified, false
    FROM poll_responses
),
counting AS (
    SELECT * FROM changes
    WHERE entity_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY destination, survey_id, entity_id, valid_from ORDER BY is_delete DESC, row_id DESC) = 1
)
SELECT destination, row_id, entity_id, status, valid_from,
    lead(valid_from) OVER (PARTITION BY destination, survey_id, entity_id ORDER BY valid_from) AS valid_to
FROM counting
QUALIFY NOT is_delete
