WITH RECURSIVE named AS (SELECT * FROM raw_orders WHERE customer_id NOT IN ('', 'None')),
spokes AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY ip_address) AS other
    FROM named
    WHERE ip_address NOT IN ('', 'None')
),
links AS (
    SELECT * FROM (SELECT * FROM spokes UNION SELECT other, customer_id FROM spokes)
    WHERE customer_id != other
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links GROUP BY ALL HAVING customer_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id)
),
members AS (SELECT customer_id, min(origin) AS ring_id FROM reached GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_size, count(*) AS ring_orders,
           count(*) FILTER (is_fraud_suspect) AS ring_suspect_orders
    FROM members JOIN named USING (customer_id)
    GROUP BY ring_id
)
SELECT customer_id, rings.* FROM members JOIN rings USING (ring_id)
