-- uses: customers_merge
SELECT customer_id, country,
       CASE WHEN country = 'Morocco' THEN 'MAD'
            WHEN country IN ('France', 'Germany', 'Spain') THEN 'EUR'
            ELSE 'USD'
       END AS default_currency,
       preferences__preferred_currency AS stated_currency,
       ifnull(stated_currency, '') NOT IN ('', default_currency) AS is_override
FROM customers_merge
