-- uses: gold_segments
SELECT customer_segment, count(*) AS customers FROM gold_segments GROUP BY ALL
