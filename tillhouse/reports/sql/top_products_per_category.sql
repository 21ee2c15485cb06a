-- uses: fct_order_lines
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER
           AS rank_number,
       product_id, revenue, orders
FROM (
    SELECT ifnull(category, 'General') AS category, product_id,
           round(sum(line_total::VARCHAR::DECIMAL(28, 10)), 2)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS orders
    FROM fct_order_lines
    WHERE product_id IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_number <= 5
