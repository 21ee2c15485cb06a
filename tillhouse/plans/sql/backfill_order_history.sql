-- uses: order_versions
SELECT * EXCLUDE (feed, seq),
       CASE WHEN feed IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'replaced'
            ELSE 'inserted'
       END AS action
FROM order_versions
WHERE feed IS NULL OR feed = 'backlog'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) = 1
