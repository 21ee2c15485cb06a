-- uses: newest_customer_records
WITH RECURSIVE fields AS (
    SELECT seq, load_id, NULL::VARCHAR AS column_name,
           CASE WHEN json_valid(extra_json) THEN extra_json::JSON END AS content
    FROM api_customers
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT seq, load_id, concat_ws('__', column_name, entry.key), entry.value
    FROM fields, json_each(fields.content) AS entry
    WHERE json_type(content) = 'OBJECT'
)
SELECT column_name,
       CASE WHEN bool_and(json_type(content) = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(json_type(content) IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string'
       END AS data_type,
       min(load_id) AS first_load_id,
       count(DISTINCT seq) AS records,
       count(DISTINCT seq) FILTER (seq IN (SELECT seq FROM newest_customer_records))
           AS current_customers
FROM fields
WHERE column_name IS NOT NULL AND json_type(content) NOT IN ('OBJECT', 'NULL')
GROUP BY column_name
