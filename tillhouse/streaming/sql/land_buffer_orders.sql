-- uses: order_versions
SELECT * EXCLUDE (feed, seq)
FROM order_versions
WHERE feed IS NULL OR feed = 'buffer'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) = 1
