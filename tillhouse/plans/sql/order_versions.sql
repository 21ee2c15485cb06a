-- The stored orders and all landed deliveries. Stored orders have no feed and no position.
-- uses: landed_deliveries
SELECT * FROM raw_orders
UNION ALL BY NAME
SELECT * EXCLUDE (arrived_at) FROM landed_deliveries
