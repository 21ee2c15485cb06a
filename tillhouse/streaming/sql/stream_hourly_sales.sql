-- uses: current_orders
SELECT date_trunc('hour', ifnull(created_at, arrived_at)) AS hour_start,
       ifnull(country, '') AS country, count(*) AS total_orders,
       round(sum(amount), 2)::DOUBLE AS revenue,
       sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100 AS avg_order_value,
       count(*) FILTER (is_fraud_suspect) AS fraud_count
FROM (SELECT *, ifnull(total_amount::VARCHAR::DECIMAL(28, 10), 0) AS amount FROM current_orders)
GROUP BY ALL
