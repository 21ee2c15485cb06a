SELECT product_id, name, category, cost_price, retail_price, stock_quantity, supplier, load_id
FROM api_products
WHERE load_id = (SELECT max(load_id) FROM api_products) AND product_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY product_id)
