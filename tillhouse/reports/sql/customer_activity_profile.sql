-- uses: customers_merge
WITH events AS (SELECT DISTINCT * FROM click_events),
bought AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (is_fraud_suspect) AS suspects,
           max(created_at) AS last_order_at
    FROM raw_orders
    GROUP BY ALL
),
browsed AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT session_id) AS visits,
           max(event_time) AS last_click_at
    FROM events
    GROUP BY ALL
),
favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, category AS top_category
    FROM events
    WHERE event_type = 'product_view' AND category IS NOT NULL
    GROUP BY customer_id, category
    ORDER BY count(*) DESC, category
)
SELECT customer_id, tier, ifnull(bought.n, 0) AS orders, ifnull(suspects, 0) AS suspect_orders,
       last_order_at, ifnull(browsed.n, 0) AS events, ifnull(visits, 0) AS sessions,
       last_click_at, top_category
FROM customers_merge
LEFT JOIN bought USING (customer_id)
LEFT JOIN browsed USING (customer_id)
LEFT JOIN favourites USING (customer_id)
