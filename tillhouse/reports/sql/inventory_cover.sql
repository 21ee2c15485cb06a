-- uses: current_orders, fct_order_lines, products_replace
WITH recent AS (
    SELECT product_id, quantity
    FROM fct_order_lines
    WHERE quantity > 0 AND order_date > (SELECT max(created_at)::DATE - 28 FROM current_orders)
)
SELECT product_id, stock_quantity, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
       28 * if(stock_quantity < 0, 0, stock_quantity)::DOUBLE / sum(quantity) AS days_of_cover
FROM products_replace LEFT JOIN recent USING (product_id)
GROUP BY product_id, stock_quantity
