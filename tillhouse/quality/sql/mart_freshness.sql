-- uses: order_versions
WITH orders AS (
    SELECT created_at::DATE AS order_date,
           round(total_amount::VARCHAR::DECIMAL(28, 10), 2) AS paid, feed IS NULL AS in_mart,
           row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) = 1 AS is_live
    FROM order_versions
    WHERE feed IS NULL OR feed = 'topic'
)
SELECT order_date,
       count(*) FILTER (is_live) AS live_orders,
       ifnull(sum(paid) FILTER (is_live), 0)::DOUBLE AS live_revenue,
       count(*) FILTER (in_mart) AS mart_orders,
       ifnull(sum(paid) FILTER (in_mart), 0)::DOUBLE AS mart_revenue,
       live_orders <> mart_orders OR live_revenue <> mart_revenue AS is_stale
FROM orders
WHERE is_live OR in_mart
GROUP BY order_date
