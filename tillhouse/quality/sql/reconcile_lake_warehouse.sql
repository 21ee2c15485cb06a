WITH lake AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
    FROM lake_orders
    WHERE order_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
)
SELECT ifnull(l.order_id, w.order_id) AS order_id,
       if(w.order_id IS NULL, 'lake_only', if(l.order_id IS NULL, 'warehouse_only', 'differs'))
           AS finding,
       l.total_amount AS lake_amount, w.total_amount AS warehouse_amount,
       ifnull(versions, 0) AS lake_rows
FROM lake AS l FULL JOIN raw_orders AS w ON l.order_id = w.order_id
WHERE (l.order_id, l.customer_id, l.country, l.total_amount, l.is_fraud_suspect, l.order_status)
    IS DISTINCT FROM
      (w.order_id, w.customer_id, w.country, w.total_amount, w.is_fraud_suspect, w.order_status)
