-- uses: exact_orders
SELECT date_trunc('month', created_at)::DATE AS order_month, ifnull(tier, 'Unknown') AS tier,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM (
    SELECT DISTINCT ON (order_id) o.*, tier
    FROM exact_orders AS o
    LEFT JOIN api_customers AS c ON c.customer_id = o.customer_id AND loaded_at <= created_at
    WHERE created_at IS NOT NULL
    ORDER BY loaded_at DESC, seq DESC
)
GROUP BY ALL
