-- The gold RFM table without the run's time.
-- uses: exact_orders
SELECT customer_id, r AS recency_days, f AS frequency, m AS monetary_value,
       CASE WHEN f >= 4 AND m >= 1500 THEN 'Champions'
            WHEN f >= 2 AND m >= 500 THEN 'Loyal Customers'
            WHEN r <= 5 THEN 'New Active'
            WHEN m >= 1000 THEN 'Big Spenders'
            ELSE 'Standard'
       END AS customer_segment
FROM (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS r, count(*) AS f,
           round(sum(amount), 2)::DOUBLE AS m
    FROM exact_orders
    GROUP BY customer_id
)
