-- The lake's census without the number of files.
-- uses: typed_lake
SELECT strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month,
       strftime(arrived_at, '%d') AS day,
       count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       round(sum(amount), 2)::DOUBLE AS revenue,
       count(*) FILTER (created_at::DATE < arrived_at::DATE) AS late_rows
FROM typed_lake
GROUP BY ALL
