SELECT *
FROM order_events
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND arrived_at <= created_at + INTERVAL 1 HOUR
