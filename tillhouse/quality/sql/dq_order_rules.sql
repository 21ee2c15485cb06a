SELECT order_id, 'order_id_format' AS rule_name, order_id AS found_value
FROM raw_orders
WHERE regexp_full_match(order_id, 'ORD-[0-9A-F]{10}') IS NOT TRUE
UNION ALL
SELECT order_id, 'customer_id_format', customer_id
FROM raw_orders
WHERE regexp_full_match(customer_id, 'CUST-[0-9]+') IS NOT TRUE
UNION ALL
SELECT order_id, 'status_matches_flag', order_status
FROM raw_orders
WHERE NOT list_contains(
    if(is_fraud_suspect, ['FLAGGED'], ['COMPLETED', 'PROCESSING']), ifnull(order_status, ''))
UNION ALL
SELECT order_id, 'reason_matches_flag', fraud_reason
FROM raw_orders
WHERE NOT list_contains(
    if(is_fraud_suspect, ['ABNORMAL_HIGH_AMOUNT', 'VELOCITY_BURST', 'RISKY_GEOLOCATION'], ['']),
    ifnull(fraud_reason, ''))
