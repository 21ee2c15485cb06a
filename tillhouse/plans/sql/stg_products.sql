-- Prices are taken as whole millionths of a dollar, so that the percentage is exact.
-- uses: products_replace
SELECT product_id, name AS product_name, category, cost_price, retail_price,
       round(margin * 0.000001, 2)::DOUBLE AS gross_margin_usd,
       sign(margin) * sign(retail)
           * ((2000 * abs(margin)::HUGEINT + abs(retail)) // nullif(2 * abs(retail), 0)) / 10
           AS margin_percentage,
       stock_quantity, supplier
FROM (
    SELECT *, (retail_price::VARCHAR::DECIMAL(28, 10) * 1000000)::HUGEINT AS retail,
           (retail - (cost_price::VARCHAR::DECIMAL(28, 10) * 1000000)::HUGEINT)::DECIMAL(28, 0)
               AS margin
    FROM products_replace
)
