SELECT canonical_url, count(*) AS events,
       count(*) FILTER (page_url IS DISTINCT FROM canonical_url) AS mismatches,
       count(DISTINCT nullif(page_url, canonical_url)) AS other_urls
FROM (
    SELECT DISTINCT *, '/shop/' || replace(lower(category), ' ', '-') || '/' || product_id
                           AS canonical_url
    FROM click_events
)
WHERE canonical_url IS NOT NULL
GROUP BY canonical_url
