-- uses: exact_orders
WITH placed AS (
    SELECT customer_id, amount, order_date, unnest([28, 0]) AS days_back
    FROM exact_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
aged AS (SELECT *, max(order_date) OVER () - order_date - days_back AS age FROM placed),
measured AS (
    SELECT customer_id, days_back, min(age) AS r, count(*) AS f,
           round(ifnull(sum(amount), 0), 2)::DOUBLE AS m
    FROM aged
    WHERE age >= 0
    GROUP BY ALL
),
segmented AS (
    SELECT *,
       CASE WHEN f >= 4 AND m >= 1500 THEN 'Champions'
            WHEN f >= 2 AND m >= 500 THEN 'Loyal Customers'
            WHEN r <= 5 THEN 'New Active'
            WHEN m >= 1000 THEN 'Big Spenders'
            ELSE 'Standard'
       END AS segment
    FROM measured
)
SELECT from_segment, to_segment, count(*) AS customers
FROM (
    SELECT ifnull(max(segment) FILTER (days_back = 28), 'Prospect') AS from_segment,
           max(segment) FILTER (days_back = 0) AS to_segment
    FROM segmented
    GROUP BY customer_id
)
GROUP BY ALL
