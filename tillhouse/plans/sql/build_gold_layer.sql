-- uses: gold_daily_sales, gold_category_sales, gold_segments
WITH groups (table_name, orders, revenue) AS (
    SELECT 'gold_daily_sales', total_orders, gross_revenue FROM gold_daily_sales
    UNION ALL SELECT 'gold_category_sales', total_orders, total_revenue FROM gold_category_sales
    UNION ALL SELECT 'gold_customer_rfm', frequency, monetary_value FROM gold_segments
)
SELECT table_name, count(orders) AS row_count, count(orders) AS exported_rows,
       ifnull(sum(orders), 0)::BIGINT AS orders,
       round(ifnull(sum(revenue::VARCHAR::DECIMAL(28, 10)), 0), 2)::DOUBLE AS revenue
FROM unnest(['gold_daily_sales', 'gold_category_sales', 'gold_customer_rfm']) AS t (table_name)
LEFT JOIN groups USING (table_name)
GROUP BY table_name
