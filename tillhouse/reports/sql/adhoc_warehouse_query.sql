-- The result of the statement that runs by default.
-- uses: customers_merge
SELECT ifnull(tier, 'Unknown') AS tier, count(DISTINCT [customer_id]) AS buyers, count(*) AS orders,
       count(*) FILTER (total_amount >= 500) AS large_orders, max(total_amount) AS largest_order
FROM raw_orders LEFT JOIN customers_merge USING (customer_id)
GROUP BY ALL
