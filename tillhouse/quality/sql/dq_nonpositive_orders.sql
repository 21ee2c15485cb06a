-- uses: exact_orders
SELECT order_id, round(amount, 2)::DOUBLE AS total_amount_usd FROM exact_orders WHERE amount < 0.005
