SELECT session_id,
       first(customer_id ORDER BY event_time, event_id) AS customer_id,
       first(page_url ORDER BY event_time, event_id) AS entry_url,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       ifnull(sum(duration_seconds) FILTER (duration_seconds > 0), 0)::BIGINT AS active_seconds
FROM (SELECT DISTINCT * FROM click_events)
WHERE session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY session_id
