-- uses: stg_products
SELECT *,
       if(stock_quantity <= 100, if(stock_quantity <= 30, 'Low Stock', 'Optimal'), 'Surplus')
           AS inventory_health,
       if(retail_price >= 100, if(retail_price >= 500, 'Premium / Luxury', 'Mid-Range'), 'Budget')
           AS price_tier
FROM stg_products
