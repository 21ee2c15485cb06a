-- uses: buffer_records
SELECT record_type, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
       END AS json_type,
       count(*) AS line_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT record_type, arrived_at, entry.key, entry.type
    FROM buffer_records, json_each(payload) AS entry
    WHERE reason IS NULL OR reason = 'no_key'
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY seq, entry.key)
)
GROUP BY ALL
