-- uses: exact_orders
SELECT grouping(country, method, category)::INTEGER AS rolled_up,
       country, method AS payment_method, category, count(*) AS total_orders,
       round(sum(amount), 2)::DOUBLE AS revenue,
       sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100 AS avg_order_value,
       count(*) FILTER (is_fraud_suspect) AS fraud_count
FROM (
    SELECT *, lower(payment_method) AS method, ifnull(primary_category, 'General') AS category
    FROM exact_orders
)
GROUP BY CUBE (country, method, category)
HAVING total_orders > 0
