SELECT * RENAME (subtotal AS subtotal_usd, discount AS discount_usd, tax AS tax_usd,
                 shipping AS shipping_usd, total_amount AS total_amount_usd),
       created_at::DATE AS order_date
FROM (
    SELECT * REPLACE (
        ifnull(primary_category, 'General') AS primary_category,
        round(subtotal::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS subtotal,
        round(discount::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS discount,
        round(tax::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS tax,
        round(shipping::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS shipping,
        round(total_amount::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS total_amount,
        lower(payment_method) AS payment_method)
    FROM raw_orders
)
