-- uses: land_buffer_orders AS raw_orders, raised_alerts
SELECT * FROM raised_alerts
