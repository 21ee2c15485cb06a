-- uses: customers_merge
SELECT seq, order_id, o.customer_id, total_amount, c.customer_id IS NOT NULL AS is_known,
       tier, loyalty_points, c.country AS customer_country
FROM order_events AS o
LEFT JOIN customers_merge AS c ON c.customer_id = o.customer_id
WHERE order_id IS NOT NULL
