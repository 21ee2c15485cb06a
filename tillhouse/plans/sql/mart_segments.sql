-- The RFM mart without the run's time.
-- uses: exact_orders
SELECT customer_id, f AS frequency, m AS monetary_value, r AS recency_days,
       CASE WHEN f >= 3 AND m >= 1200 THEN 'Champions'
            WHEN f >= 2 AND m >= 500 THEN 'Loyal Customers'
            WHEN r <= 3 THEN 'New Active'
            WHEN m >= 800 THEN 'High Value'
            ELSE 'Standard'
       END AS rfm_segment
FROM (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS r, count(*) AS f,
           sum(round(amount, 2))::DOUBLE AS m
    FROM exact_orders
    GROUP BY customer_id
)
