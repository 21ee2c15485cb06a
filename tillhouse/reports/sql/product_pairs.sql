-- uses: fct_order_lines
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM fct_order_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_a, count(*) / b.holding AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.holding * b.holding) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
