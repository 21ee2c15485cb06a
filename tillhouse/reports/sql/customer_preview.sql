-- uses: customers_merge
SELECT customer_id, first_name, last_name, country, tier, loyalty_points
FROM customers_merge
ORDER BY customer_id
LIMIT 10
