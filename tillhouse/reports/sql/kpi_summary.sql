-- uses: exact_orders
SELECT count(*) AS total_orders, round(ifnull(sum(amount), 0), 2)::DOUBLE AS total_revenue,
       ifnull(sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100, 0) AS avg_order_value,
       count(*) FILTER (is_fraud_suspect) AS fraud_suspects,
       (SELECT count(DISTINCT customer_id) FROM api_customers) AS customers
FROM exact_orders
