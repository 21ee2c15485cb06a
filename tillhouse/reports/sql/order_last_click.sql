-- uses: current_orders
SELECT DISTINCT ON (order_id)
       order_id, o.customer_id, event_id, session_id, event_type,
       c.device AS click_device, c.event_time AS clicked_at
FROM current_orders AS o
LEFT JOIN click_events AS c
    ON c.customer_id = o.customer_id
   AND c.event_time BETWEEN created_at - INTERVAL 24 HOUR AND created_at
ORDER BY c.event_time DESC, event_id DESC
