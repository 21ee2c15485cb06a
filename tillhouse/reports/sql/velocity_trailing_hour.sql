-- uses: exact_orders
SELECT order_id, customer_id, created_at, count(*) OVER last_hour AS window_orders,
       round(ifnull(sum(amount) OVER last_hour, 0), 2)::DOUBLE AS window_amount
FROM exact_orders
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
WINDOW last_hour AS (
    PARTITION BY customer_id ORDER BY created_at
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
QUALIFY window_orders >= 3
