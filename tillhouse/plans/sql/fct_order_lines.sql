-- uses: current_orders
SELECT order_id, line_number, customer_id, created_at::DATE AS order_date, line.*
FROM (
    SELECT *, generate_subscripts(line_items, 1)::INTEGER AS line_number, unnest(line_items) AS line
    FROM current_orders
)
