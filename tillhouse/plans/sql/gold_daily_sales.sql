-- uses: exact_orders
SELECT order_date, country, count(*) AS total_orders,
       round(sum(amount), 2)::DOUBLE AS gross_revenue,
       sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100 AS avg_order_value,
       round(sum(discount::VARCHAR::DECIMAL(28, 10)), 2)::DOUBLE AS total_discounts,
       count(*) FILTER (is_fraud_suspect) AS fraud_count
FROM exact_orders
GROUP BY ALL
