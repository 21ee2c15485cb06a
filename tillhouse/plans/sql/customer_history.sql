WITH starts AS (
    SELECT * FROM api_customers
    WHERE customer_id IS NOT NULL
    QUALIFY [tier, country, email] IS DISTINCT FROM
        lag([tier, country, email]) OVER (PARTITION BY customer_id ORDER BY seq)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_number, tier, country, email,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
       lead(seq) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY seq)
