-- uses: customers_merge
SELECT customer_id, first_name, last_name,
       ifnull(first_name, '') || ' ' || ifnull(last_name, '') AS full_name,
       email, country, tier, loyalty_points, registered_at
FROM customers_merge
