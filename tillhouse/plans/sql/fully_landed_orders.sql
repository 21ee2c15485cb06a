-- The order table after the backfill and the buffer.
-- uses: order_versions
SELECT * EXCLUDE (feed, seq)
FROM order_versions
WHERE feed IS DISTINCT FROM 'topic'
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY feed = 'buffer' DESC NULLS LAST, seq DESC) = 1
