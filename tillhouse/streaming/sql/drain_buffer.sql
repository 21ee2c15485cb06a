-- uses: buffer_records
WITH judged AS (
    SELECT seq, CASE WHEN reason IS NOT NULL THEN 'quarantined'
                     WHEN record_type = 'order' THEN 'order'
                     WHEN seq = min(seq) OVER (PARTITION BY record_type, payload ->> 'event_id')
                         THEN 'click'
                     ELSE 'repeat' END AS fate
    FROM buffer_records
)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (fate IS NULL) AS blank_lines,
       count(*) FILTER (fate = 'quarantined') AS quarantined_lines,
       count(*) FILTER (fate = 'order') AS order_lines,
       count(*) FILTER (fate = 'click') AS click_lines,
       count(*) FILTER (fate = 'repeat') AS repeated_clicks,
       false AS still_buffered
FROM stream_buffer LEFT JOIN judged USING (seq)
GROUP BY file_name
