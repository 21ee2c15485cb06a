-- How often a view of one product followed a view of another. Other views have no source.
SELECT nullif(previous_id, product_id) AS source, product_id AS target, count(*) AS weight
FROM (
    SELECT *, lag(product_id) OVER in_order AS previous_id
    FROM (SELECT DISTINCT * FROM click_events)
    WHERE event_type = 'product_view'
      AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id)
)
GROUP BY ALL
