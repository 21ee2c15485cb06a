-- uses: customers_merge, products_replace, exchange_rates_append
SELECT 'customers' AS table_name, 'merge' AS disposition,
       count(DISTINCT load_id) AS loads, max(load_id) AS last_load_id, count(*) AS rows_read,
       count(*) - count(customer_id) AS rows_rejected,
       (SELECT count(*) FROM customers_merge) AS rows_stored
FROM api_customers
UNION ALL
SELECT 'products', 'replace', count(DISTINCT load_id), max(load_id), count(*),
       count(*) - count(product_id), (SELECT count(*) FROM products_replace)
FROM api_products
UNION ALL
SELECT 'exchange_rates', 'append', count(DISTINCT load_id), max(load_id), count(*),
       0, (SELECT count(*) FROM exchange_rates_append)
FROM api_exchange_rates
