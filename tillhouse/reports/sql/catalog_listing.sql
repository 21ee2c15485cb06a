-- uses: products_replace
SELECT product_id, name, category, cost_price, retail_price, stock_quantity FROM products_replace
