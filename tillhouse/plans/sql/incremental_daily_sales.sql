-- uses: order_versions
SELECT created_at::DATE AS order_date, country, count(*) AS total_orders,
       round(sum(total_amount::VARCHAR::DECIMAL(28, 10)), 2)::DOUBLE AS gross_revenue
FROM (
    SELECT * FROM order_versions
    WHERE feed IS NULL OR feed = 'topic'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) = 1
)
GROUP BY ALL
