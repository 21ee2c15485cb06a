-- Every accepted delivery of the three feeds as a flat order with defaults.
-- uses: order_messages
SELECT feed, seq, arrived_at, order_id, customer_id,
       ifnull(item_count, 1) AS item_count,
       coalesce(nullif(primary_category, ''), first_category, 'General') AS primary_category,
       ifnull(subtotal, 0) AS subtotal, ifnull(discount, 0) AS discount, ifnull(tax, 0) AS tax,
       ifnull(shipping, 0) AS shipping, ifnull(total_amount, 0) AS total_amount,
       ifnull(payment_method, 'credit_card') AS payment_method,
       ifnull(currency, 'USD') AS currency,
       ifnull(city, '') AS city, ifnull(country, '') AS country,
       ifnull(device, '') AS device, ifnull(ip_address, '') AS ip_address,
       ifnull(is_fraud_suspect, false) AS is_fraud_suspect,
       ifnull(fraud_reason, '') AS fraud_reason,
       ifnull(order_status, 'COMPLETED') AS order_status,
       ifnull(created_at, date_trunc('second', arrived_at)) AS created_at
FROM (
    SELECT * FROM order_messages
    UNION ALL BY NAME
    SELECT *, 'backlog' AS feed, line_items[1].category AS first_category
    FROM order_events
    WHERE order_id IS NOT NULL
)
