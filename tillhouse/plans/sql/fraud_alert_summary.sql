-- uses: raised_alerts
SELECT count(*) AS total_alerts, count(*) FILTER (severity = 'HIGH') AS high_severity_alerts,
       count(DISTINCT order_id) AS alerted_orders
FROM raised_alerts
