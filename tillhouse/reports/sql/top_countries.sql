-- uses: exact_orders
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, country NULLS LAST))::INTEGER
           AS rank_number, *
FROM (SELECT country, round(sum(amount), 2)::DOUBLE AS revenue FROM exact_orders GROUP BY ALL)
QUALIFY rank_number <= 8
