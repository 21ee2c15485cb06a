-- uses: stg_orders
SELECT order_date, country, payment_method, count(*) AS total_orders,
       sum(subtotal_usd::DECIMAL(38, 2))::DOUBLE AS gross_sales,
       sum(discount_usd::DECIMAL(38, 2))::DOUBLE AS total_discounts,
       sum(tax_usd::DECIMAL(38, 2))::DOUBLE AS total_tax,
       sum(shipping_usd::DECIMAL(38, 2))::DOUBLE AS total_shipping,
       sum(paid)::DOUBLE AS net_revenue,
       sign(sum(paid)) * ((floor(abs(sum(paid)) * 200)::HUGEINT + count(paid))
           // (2 * count(paid))) / 100 AS avg_order_value,
       count(*) FILTER (is_fraud_suspect) AS flagged_fraud_orders
FROM (SELECT *, total_amount_usd::DECIMAL(30, 2) AS paid FROM stg_orders)
GROUP BY ALL
