SELECT event_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT customer_id) AS customers, sum(duration_seconds)::BIGINT AS total_seconds,
       total_seconds / count(duration_seconds) AS avg_seconds
FROM (SELECT DISTINCT * FROM click_events)
GROUP BY event_type
