SELECT order_id, seq, customer_id, total_amount, order_status, created_at, arrived_at
FROM order_events
WHERE order_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
