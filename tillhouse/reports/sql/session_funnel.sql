-- uses: current_orders
WITH events AS (SELECT * FROM click_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
visits AS (
    SELECT session_id, min(event_time)::DATE AS session_date,
           first(device ORDER BY event_time, event_id) AS device,
           first(customer_id ORDER BY event_time, event_id) AS customer_id,
           min(event_time) FILTER (event_type = 'product_view') AS viewed_at
    FROM events
    GROUP BY session_id
),
carts AS (
    SELECT *, (
        SELECT min(event_time) FROM events AS e
        WHERE e.session_id = v.session_id AND event_type = 'add_to_cart' AND event_time >= viewed_at
    ) AS carted_at
    FROM visits AS v
),
outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM current_orders AS o
        WHERE o.customer_id = c.customer_id
          AND created_at BETWEEN carted_at AND carted_at + INTERVAL 24 HOUR
    ) AS has_order
    FROM carts AS c
)
SELECT session_date, device, count(*) AS sessions, count(viewed_at) AS viewed,
       count(carted_at) AS carted, count(*) FILTER (has_order) AS ordered
FROM outcomes
GROUP BY ALL
