WITH loads AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prior_id
    FROM (SELECT DISTINCT load_id FROM api_products)
),
listed AS (
    SELECT * FROM api_products
    WHERE product_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY load_id, product_id)
),
later AS (SELECT listed.* FROM listed JOIN loads USING (load_id) WHERE prior_id IS NOT NULL),
earlier AS (
    SELECT listed.* REPLACE (loads.load_id AS load_id)
    FROM listed JOIN loads ON listed.load_id = prior_id
)
SELECT load_id, product_id,
       if(earlier.seq IS NULL, 'added', if(later.seq IS NULL, 'removed', 'repriced'))
           AS change_type,
       earlier.cost_price AS old_cost, later.cost_price AS new_cost,
       earlier.retail_price AS old_retail, later.retail_price AS new_retail
FROM earlier FULL JOIN later USING (load_id, product_id)
WHERE change_type != 'repriced'
   OR old_cost IS DISTINCT FROM new_cost OR old_retail IS DISTINCT FROM new_retail
