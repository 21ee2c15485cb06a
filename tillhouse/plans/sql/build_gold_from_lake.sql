-- uses: typed_lake
WITH lake AS (SELECT *, created_at::DATE AS placed FROM typed_lake),
members AS (
    SELECT 'fct_daily_sales' AS gold_table, placed AS order_date, country AS group_key, * FROM lake
    UNION ALL SELECT 'fct_category_sales', NULL, primary_category, * FROM lake
    UNION ALL SELECT 'fct_customer_rfm', NULL, customer_id, * FROM lake
),
groups AS (
    SELECT gold_table, order_date, group_key, count(order_id) AS f,
           round(sum(amount), 2)::DOUBLE AS m,
           sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
               // (2 * count(amount))) / 100 AS mean,
           round(sum(discount::VARCHAR::DECIMAL(28, 10)), 2)::DOUBLE AS discounts,
           count(*) FILTER (is_fraud_suspect) AS suspects,
           (SELECT max(placed) FROM lake) - max(placed) AS r
    FROM members
    GROUP BY gold_table, order_date, group_key
)
SELECT gold_table, order_date, group_key, f AS total_orders, m AS revenue,
       if(gold_table = 'fct_customer_rfm', NULL, mean) AS avg_value,
       if(gold_table = 'fct_daily_sales', discounts, NULL) AS total_discounts,
       if(gold_table = 'fct_daily_sales', suspects, NULL) AS fraud_suspect_count,
       if(gold_table = 'fct_customer_rfm', r, NULL) AS recency_days,
       CASE WHEN gold_table != 'fct_customer_rfm' THEN NULL
            WHEN f >= 4 AND m >= 1500 THEN 'Champions'
            WHEN f >= 2 AND m >= 500 THEN 'Loyal Customers'
            WHEN r <= 7 THEN 'New Active'
            ELSE 'Standard'
       END AS customer_segment
FROM groups
