SELECT *
FROM api_customers
WHERE customer_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
