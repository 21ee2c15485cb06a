-- Every buffer line that is not blank, with its payload and the reason to reject it, if any.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document
    FROM stream_buffer
    WHERE regexp_matches(raw_line, '[^ \t]')
)
SELECT seq, arrived_at, file_name, raw_line,
       document ->> 'type' AS record_type,
       document -> 'payload' AS payload,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(record_type, '') NOT IN ('order', 'event') THEN 'unknown_type'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN (payload ->> (record_type || '_id')) IS NULL THEN 'no_key'
       END AS reason
FROM parsed
