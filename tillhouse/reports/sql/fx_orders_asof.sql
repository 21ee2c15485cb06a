-- uses: exact_orders, customers_merge, usable_rates
WITH wanted AS (
    SELECT order_id, created_at, amount,
           upper(ifnull(nullif(preferences__preferred_currency, ''), 'USD')) AS target_currency
    FROM exact_orders LEFT JOIN customers_merge USING (customer_id)
),
rated AS (
    SELECT DISTINCT ON (order_id) w.*, if(w.target_currency = 'USD', 1, r.rate) AS rate
    FROM wanted AS w
    LEFT JOIN usable_rates AS r
        ON r.target_currency = w.target_currency AND updated_at <= created_at
    ORDER BY updated_at DESC, load_id DESC, r.rate DESC
)
SELECT order_id, target_currency, rate,
       round(amount * rate::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS converted_amount
FROM rated
