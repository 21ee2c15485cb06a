SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(DISTINCT event_id) AS events
FROM click_events
WHERE event_time IS NOT NULL
GROUP BY ALL
