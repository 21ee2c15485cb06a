-- uses: fct_order_lines, products_replace
WITH sold AS (
    SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           round(sum(line_total::VARCHAR::DECIMAL(28, 10)), 2) AS earned
    FROM fct_order_lines
    WHERE product_id IS NOT NULL AND line_total IS NOT NULL AND quantity > 0
    GROUP BY product_id
),
costed AS (
    SELECT *, round(cost_price::VARCHAR::DECIMAL(28, 10) * units, 2) AS spent
    FROM sold LEFT JOIN products_replace USING (product_id)
)
SELECT product_id, load_id IS NOT NULL AS in_catalog, category, supplier, orders, units,
       earned::DOUBLE AS revenue, spent::DOUBLE AS cost, (earned - spent)::DOUBLE AS gross_profit
FROM costed
