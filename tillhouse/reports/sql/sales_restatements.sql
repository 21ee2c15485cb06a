-- Every night's whole report, compared with the one before. Nights without arrivals change nothing.
-- uses: typed_lake
WITH nights AS (
    SELECT DISTINCT arrived_at::DATE AS run_date FROM typed_lake
), seen AS (
    SELECT run_date, created_at::DATE AS order_date, amount, seq
    FROM nights JOIN typed_lake ON arrived_at::DATE <= run_date
    WHERE order_id NOT IN ('', 'None')
    QUALIFY seq = max(seq) OVER (PARTITION BY run_date, order_id)
), reports AS (
    SELECT run_date, order_date, count(seq) AS total_orders,
           round(ifnull(sum(amount), 0), 2) AS revenue
    FROM (FROM nights, (SELECT DISTINCT order_date FROM seen))
    LEFT JOIN seen USING (run_date, order_date)
    GROUP BY ALL
)
SELECT run_date, order_date, total_orders, revenue::DOUBLE AS gross_revenue,
       total_orders - lag(total_orders, 1, 0) OVER earlier AS orders_change,
       (revenue - lag(revenue, 1, 0) OVER earlier)::DOUBLE AS revenue_change
FROM reports
WINDOW earlier AS (PARTITION BY order_date ORDER BY run_date)
QUALIFY order_date < run_date AND (orders_change <> 0 OR revenue_change <> 0)
