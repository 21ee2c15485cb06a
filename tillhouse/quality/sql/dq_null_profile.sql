-- Each table gets one padding row, which is not counted, so that an empty table is listed too.
WITH as_text AS (
    SELECT 'raw_orders' AS table_name, true AS counts, COLUMNS(*)::VARCHAR FROM raw_orders
    UNION ALL BY NAME
    SELECT 'lake_orders' AS table_name, true AS counts,
           COLUMNS(* EXCLUDE (seq, arrived_at))::VARCHAR
    FROM lake_orders
    UNION ALL BY NAME
    SELECT unnest(['raw_orders', 'lake_orders']) AS table_name
)
SELECT table_name, column_name, count(counts) AS row_count,
       count(counts) FILTER (content IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(content, ' *')) AS blank_count,
       count(*) FILTER (content = 'None') AS none_count
FROM as_text
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counts))))
GROUP BY ALL
