-- The stored orders with their total as a decimal.
SELECT *, created_at::DATE AS order_date, total_amount::VARCHAR::DECIMAL(28, 10) AS amount
FROM raw_orders
