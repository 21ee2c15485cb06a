-- uses: exact_orders
SELECT customer_id, count(*) AS orders, ifnull(sum(round(amount, 2)), 0)::DOUBLE AS lost_spend_usd,
       max(created_at) AS last_order_at
FROM exact_orders ANTI JOIN api_customers USING (customer_id)
GROUP BY customer_id
