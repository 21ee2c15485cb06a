-- The last delivered version of every order in the backlog.
SELECT *
FROM order_events
WHERE order_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
