-- uses: order_messages
WITH last_messages AS (
    SELECT feed, order_id, total_amount, count(*) OVER same_order AS deliveries
    FROM order_messages
    WINDOW same_order AS (PARTITION BY feed, order_id)
    QUALIFY seq = max(seq) OVER same_order
)
SELECT order_id,
       if(b.feed IS NULL, 'topic_only', if(t.feed IS NULL, 'buffer_only', 'differs')) AS finding,
       t.total_amount AS topic_amount, ifnull(t.deliveries, 0) AS topic_deliveries,
       b.total_amount AS buffer_amount, ifnull(b.deliveries, 0) AS buffer_deliveries
FROM (FROM last_messages WHERE feed = 'topic') AS t
FULL JOIN (FROM last_messages WHERE feed = 'buffer') AS b USING (order_id)
WHERE finding <> 'differs' OR topic_amount IS DISTINCT FROM buffer_amount
