-- uses: timely_deliveries
SELECT customer_id, date_trunc('hour', created_at) AS hour_start,
       count(DISTINCT code) AS country_count,
       string_agg(DISTINCT code, ',' ORDER BY code) AS countries,
       count(DISTINCT order_id) AS orders
FROM (SELECT *, upper(trim(country, ' ')) AS code FROM timely_deliveries)
WHERE code != ''
GROUP BY ALL
HAVING country_count >= 2
