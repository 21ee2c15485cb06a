-- uses: build_silver_orders AS silver
SELECT * EXCLUDE (order_date, versions, first_arrived_at)
FROM silver
WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
