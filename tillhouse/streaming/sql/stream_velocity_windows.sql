-- uses: timely_deliveries
SELECT customer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT order_id) AS orders
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, created_at) - to_minutes(unnest(range(0, 60, 10)))
                  AS window_start
    FROM timely_deliveries
)
GROUP BY customer_id, window_start
HAVING orders >= 3
