-- The alerts of both rules, without the run's time.
WITH judged AS (
    SELECT *, total_amount >= 2000 AS is_high,
           is_fraud_suspect AND count(customer_id) OVER (PARTITION BY customer_id) >= 3 AS is_burst
    FROM raw_orders
)
SELECT prefix || order_id AS alert_id, order_id, customer_id, total_amount,
       alert_type, risk_score, severity
FROM judged
JOIN (VALUES ('ALT-HIGH-', 'HIGH_TRANSACTION_VALUE', 0.85::DOUBLE, 'HIGH'),
             ('ALT-VELO-', 'VELOCITY_BURST', 0.75::DOUBLE, 'MEDIUM')
     ) AS kind (prefix, alert_type, risk_score, severity)
    ON if(severity = 'HIGH', is_high, is_burst)
