-- uses: stg_orders, stg_customers, stg_products, dim_customers, dim_products
-- uses: fct_daily_sales, mart_segments, fct_fraud_monitoring, run_quality_checks
WITH controlled (model, amount) AS (
    SELECT 'stg_orders', total_amount_usd FROM stg_orders
    UNION ALL SELECT 'stg_customers', loyalty_points FROM stg_customers
    UNION ALL SELECT 'stg_products', gross_margin_usd FROM stg_products
    UNION ALL SELECT 'dim_customers', lifetime_spend_usd FROM dim_customers
    UNION ALL SELECT 'dim_products', gross_margin_usd FROM dim_products
    UNION ALL SELECT 'fct_daily_sales', net_revenue FROM fct_daily_sales
    UNION ALL SELECT 'fct_customer_rfm', monetary_value FROM mart_segments
    UNION ALL SELECT 'fct_fraud_monitoring', total_amount_usd FROM fct_fraud_monitoring
),
tested AS (
    SELECT asset AS model, sum(failures) AS failures
    FROM run_quality_checks
    WHERE NOT (column_name = 'net_revenue' AND check_name = 'positive')
    GROUP BY asset
)
SELECT model, if(model LIKE 'stg%', 'view', 'table') AS materialization,
       count(controlled.model) AS row_count,
       round(ifnull(sum(amount::VARCHAR::DECIMAL(28, 10)), 0), 2)::DOUBLE AS control_total,
       ifnull(max(failures), 0)::BIGINT AS test_failures
FROM unnest(['stg_orders', 'stg_customers', 'stg_products', 'dim_customers', 'dim_products',
             'fct_daily_sales', 'fct_customer_rfm', 'fct_fraud_monitoring']) AS t (model)
LEFT JOIN controlled USING (model)
LEFT JOIN tested USING (model)
GROUP BY model
