-- uses: exact_orders
SELECT order_date, round(sum(amount), 2)::DOUBLE AS revenue, count(*) AS orders,
       sign(sum(amount)) * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount))
           // (2 * count(amount))) / 100 AS aov
FROM exact_orders
GROUP BY order_date
