SELECT concat('ALT-HIGH-', order_id) AS alert_id, order_id, customer_id, total_amount, kind.*,
       arrived_at AS detected_at
FROM order_events
JOIN (VALUES ('HIGH_TRANSACTION_VALUE', 0.85::DOUBLE, 'HIGH')
     ) AS kind (alert_type, risk_score, severity)
    ON order_id IS NOT NULL AND total_amount >= 2000
QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
