WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    promotion_name,
    CAST(sum(if(event_name = 'view_promotion', quantity, 0)) AS bigint) AS items_viewed,
    CAST(sum(if(event_name = 'select_promotion', quantity, 0)) AS bigint) AS items_clicked,
    CAST(sum(if(event_name = 'purchase', quantity * price, 0)) AS decimal(38, 2)) AS item_revenue
FROM items
WHERE event_name IN ('view_promotion', 'select_promotion', 'purchase')
GROUP BY ALL
