SELECT * REPLACE (if(
           regexp_full_match(updated_at,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(updated_at, '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC',
           NULL) AS updated_at)
FROM (SELECT DISTINCT * FROM api_exchange_rates)
