-- The accepted orders of the topic and the buffer, typed; unreadable fields are null.
-- uses: buffer_records
WITH payloads AS (
    SELECT 'buffer' AS feed, seq, arrived_at, payload AS p
    FROM buffer_records
    WHERE record_type = 'order' AND reason IS NULL
    UNION ALL
    SELECT 'topic', seq, arrived_at, CASE WHEN json_valid(message) THEN message::JSON END
    FROM order_topic
)
SELECT feed, seq, arrived_at,
       p ->> 'order_id' AS order_id,
       p ->> 'customer_id' AS customer_id,
       try_cast(trunc(try_cast(p ->> 'item_count' AS DOUBLE)) AS INTEGER) AS item_count,
       p ->> 'primary_category' AS primary_category,
       p ->> '$.items[0].category' AS first_category,
       try_cast(p ->> 'subtotal' AS DOUBLE) AS subtotal,
       try_cast(p ->> 'discount' AS DOUBLE) AS discount,
       try_cast(p ->> 'tax' AS DOUBLE) AS tax,
       try_cast(p ->> 'shipping' AS DOUBLE) AS shipping,
       try_cast(p ->> 'total_amount' AS DOUBLE) AS total_amount,
       p ->> 'payment_method' AS payment_method,
       p ->> 'currency' AS currency,
       p ->> 'city' AS city,
       p ->> 'country' AS country,
       p ->> 'device' AS device,
       p ->> 'ip_address' AS ip_address,
       lower(p ->> 'is_fraud_suspect') = 'true' AS is_fraud_suspect,
       p ->> 'fraud_reason' AS fraud_reason,
       p ->> 'order_status' AS order_status,
       if(
           regexp_full_match(p ->> 'created_at',
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(p ->> 'created_at', '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC',
           NULL) AS created_at
FROM payloads
WHERE (p ->> 'order_id') IS NOT NULL
