-- uses: exact_orders, usable_rates
WITH newest AS (
    SELECT DISTINCT ON (target_currency) target_currency, rate
    FROM usable_rates
    ORDER BY updated_at DESC, load_id DESC, rate DESC
),
days AS (SELECT order_date, round(sum(amount), 2) AS earned FROM exact_orders GROUP BY ALL)
SELECT order_date, target_currency, rate, earned::DOUBLE AS revenue_usd,
       round(earned * rate::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS converted_revenue
FROM days, newest
