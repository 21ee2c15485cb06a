-- uses: typed_lake
SELECT * EXCLUDE (seq, arrived_at, amount)
         REPLACE (ifnull(primary_category, 'General') AS primary_category),
       created_at::DATE AS order_date,
       count(*) OVER same_order AS versions,
       min(arrived_at) OVER same_order AS first_arrived_at
FROM typed_lake
WHERE order_id NOT IN ('', 'None')
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY seq = max(seq) OVER same_order
