SELECT arrived_at::DATE AS arrival_date, count(*) AS deliveries,
       count(*) - count(created_at) AS untimed,
       count(*) FILTER (lag_micros > 3600e6) AS over_hour,
       count(*) FILTER (lag_micros > 86400e6) AS over_day,
       floor(max(lag_micros) * 0.000001)::BIGINT AS max_lag_seconds,
       count(*) FILTER (created_at + INTERVAL 1 HOUR < newest) AS out_of_order
FROM (
    SELECT *, epoch_us(arrived_at) - epoch_us(created_at) AS lag_micros,
           max(created_at) OVER (ORDER BY seq) AS newest
    FROM order_events
)
GROUP BY ALL
