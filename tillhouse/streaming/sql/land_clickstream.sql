-- uses: land_topic_clicks
SELECT event_id, session_id, customer_id, event_type, product_id, category, page_url,
       duration_seconds, device, country, event_time, arrival_date
FROM land_topic_clicks
WHERE feed = 'buffer'
