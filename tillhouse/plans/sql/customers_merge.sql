-- uses: newest_customer_records
SELECT customer_id, first_name, last_name, email, country, tier, loyalty_points,
       preferences.preferred_category AS preferences__preferred_category,
       preferences.newsletter_subscribed AS preferences__newsletter_subscribed,
       preferences.preferred_currency AS preferences__preferred_currency,
       if(
           regexp_full_match(registered_at,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(regexp_replace(registered_at, '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC',
           NULL) AS registered_at,
       load_id
FROM newest_customer_records
