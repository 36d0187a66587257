WITH @sessionized_hits
SELECT
    property_id,
    report_date,
    item_name,
    item_id,
    CAST(sum(if(event_name = 'view_item', quantity, 0)) AS bigint) AS items_viewed,
    CAST(sum(if(event_name = 'add_to_cart', quantity, 0)) AS bigint) AS items_added_to_cart,
    CAST(sum(if(event_name = 'purchase', quantity, 0)) AS bigint) AS items_purchased,
    CAST(sum(if(event_name = 'purchase', quantity * price, 0)) AS decimal(38, 2)) AS item_revenue
FROM items
WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
GROUP BY ALL
