SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id))::INTEGER
           AS rank_number,
       order_id, customer_id, primary_category, total_amount, payment_method, city, country,
       is_fraud_suspect, created_at
FROM raw_orders
QUALIFY rank_number <= 10
