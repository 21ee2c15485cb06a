SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'raw_orders' AS table_name, order_id AS key_value FROM raw_orders
    UNION ALL SELECT 'lake_orders', order_id FROM lake_orders
    UNION ALL SELECT 'order_events', order_id FROM order_events
    UNION ALL SELECT 'click_events', event_id FROM click_events
)
GROUP BY ALL
HAVING count(key_value) > 1
