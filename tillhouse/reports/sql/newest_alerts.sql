-- The alert feed without the run's time.
-- uses: raised_alerts
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, alert_id))::INTEGER
           AS rank_number,
       alert_id, order_id, raised_alerts.customer_id, raised_alerts.total_amount, alert_type,
       severity
FROM raised_alerts JOIN raw_orders USING (order_id)
QUALIFY rank_number <= 10
