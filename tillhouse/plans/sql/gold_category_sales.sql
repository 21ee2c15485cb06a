-- uses: exact_orders
SELECT ifnull(primary_category, 'General') AS category, count(*) AS total_orders,
       round(sum(amount), 2)::DOUBLE AS total_revenue,
       sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100 AS avg_basket
FROM exact_orders
GROUP BY ALL
