-- uses: stg_orders
WITH rated AS (
    SELECT *,
           if(total_amount_usd >= 2000, if(total_amount_usd >= 4000, 'CRITICAL', 'HIGH'), 'MEDIUM')
               AS risk_severity
    FROM stg_orders
)
SELECT order_id, customer_id, total_amount_usd, payment_method, country, city, ip_address, device,
       ifnull(fraud_reason, 'HIGH_VALUE_THRESHOLD') AS fraud_reason,
       risk_severity, created_at AS incident_time
FROM rated
WHERE is_fraud_suspect OR risk_severity != 'MEDIUM'
