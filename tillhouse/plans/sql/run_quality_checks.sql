-- uses: stg_orders, dim_customers, fct_daily_sales
WITH cells (asset, column_name, content) AS (
    SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'total_amount', total_amount::VARCHAR FROM raw_orders
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'total_amount_usd', total_amount_usd::VARCHAR FROM stg_orders
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'fct_daily_sales', 'order_date', order_date::VARCHAR FROM fct_daily_sales
    UNION ALL SELECT 'fct_daily_sales', 'net_revenue', net_revenue::VARCHAR FROM fct_daily_sales
),
declared AS (
    SELECT asset, column_name, unnest(checks) AS check_name
    FROM (VALUES ('raw_orders', 'order_id', ['not_null', 'unique']),
                 ('raw_orders', 'total_amount', ['positive']),
                 ('stg_orders', 'order_id', ['not_null', 'unique']),
                 ('stg_orders', 'total_amount_usd', ['not_null', 'positive']),
                 ('dim_customers', 'customer_id', ['not_null', 'unique']),
                 ('fct_daily_sales', 'order_date', ['not_null']),
                 ('fct_daily_sales', 'net_revenue', ['not_null', 'positive'])
    ) AS t (asset, column_name, checks)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT asset, column_name, check_name, ifnull(sum(n), 0)::BIGINT AS rows_checked,
           ifnull(sum(CASE check_name
               WHEN 'not_null' THEN if(content IS NULL, n, 0)
               WHEN 'unique' THEN if(content IS NOT NULL AND n > 1, 1, 0)
               WHEN 'positive' THEN if(try_cast(content AS DOUBLE) <= 0, n, 0)
           END), 0)::BIGINT AS failures
    FROM declared
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (asset, column_name)
    GROUP BY ALL
)
