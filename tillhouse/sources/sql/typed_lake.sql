-- The lake's rows with the order time in UTC and the total as a decimal.
SELECT * REPLACE (if(
           regexp_full_match(created_at,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(created_at, '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC',
           NULL) AS created_at),
       total_amount::VARCHAR::DECIMAL(28, 10) AS amount
FROM lake_orders
