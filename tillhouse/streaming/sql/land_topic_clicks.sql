-- uses: buffer_records
WITH sent AS (
    SELECT 'buffer' AS feed, seq, arrived_at, payload
    FROM buffer_records
    WHERE record_type = 'event' AND reason IS NULL
    UNION ALL
    SELECT 'topic', seq, arrived_at, CASE WHEN json_valid(message) THEN message::JSON END
    FROM event_topic
)
SELECT payload ->> 'event_id' AS event_id,
       payload ->> 'session_id' AS session_id,
       payload ->> 'customer_id' AS customer_id,
       payload ->> 'event_type' AS event_type,
       payload ->> 'product_id' AS product_id,
       payload ->> 'category' AS category,
       payload ->> 'page_url' AS page_url,
       try_cast(trunc(try_cast(payload ->> 'duration_seconds' AS DOUBLE)) AS INTEGER)
           AS duration_seconds,
       payload ->> 'device' AS device,
       payload ->> 'country' AS country,
       if(
           regexp_full_match(payload ->> 'timestamp',
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(payload ->> 'timestamp', '(:\d\d:[\d.]+)$', '\1Z')
               AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
           NULL) AS event_time,
       arrived_at::DATE AS arrival_date, feed
FROM sent
WHERE (payload ->> 'event_id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload ->> 'event_id' ORDER BY feed, seq) = 1
