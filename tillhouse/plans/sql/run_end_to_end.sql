-- uses: fully_landed_orders AS raw_orders
-- uses: ingest_api_sources, build_gold_layer, build_marts, raised_alerts
SELECT table_name, rows_stored AS row_count, NULL::DOUBLE AS control_total FROM ingest_api_sources
UNION ALL
SELECT table_name, row_count, revenue FROM build_gold_layer
UNION ALL
SELECT model, row_count, control_total FROM build_marts WHERE materialization = 'table'
UNION ALL
SELECT 'raw_orders', count(*),
       round(ifnull(sum(total_amount::VARCHAR::DECIMAL(28, 10)), 0), 2)::DOUBLE
FROM raw_orders
UNION ALL
SELECT 'fraud_alerts', count(*),
       round(ifnull(sum(total_amount::VARCHAR::DECIMAL(28, 10)), 0), 2)::DOUBLE
FROM raised_alerts
