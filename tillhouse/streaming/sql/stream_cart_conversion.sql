WITH additions AS (
    SELECT DISTINCT event_id, customer_id, product_id, event_time AS added_at
    FROM click_events
    WHERE event_type = 'add_to_cart'
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
purchases AS (
    SELECT seq, order_id, customer_id, created_at, unnest(line_items).product_id AS product_id
    FROM order_events
    WHERE order_id IS NOT NULL
)
SELECT a.*, order_id, created_at AS ordered_at, order_id IS NULL AS is_abandoned
FROM additions AS a
LEFT JOIN purchases AS p
    ON p.customer_id = a.customer_id AND p.product_id = a.product_id
   AND created_at BETWEEN added_at AND added_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, seq) = 1
