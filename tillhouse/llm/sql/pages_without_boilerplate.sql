WITH shown AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           html.regexp_replace('<!--.*?(-->|\z)|<script\b.*?(</script>|\z)|'
                               || '<style\b.*?(</style>|\z)', '', 'gis')
               .regexp_replace('</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|'
                               || 'figcaption|figure|footer|form|h[1-6]|head|header|hr|li|main|nav|'
                               || 'ol|p|pre|section|table|td|th|title|tr|ul)([\s/][^<>]*)?>',
                               chr(10), 'gi')
               .regexp_replace('<[/!?]?[A-Za-z][^<>]*>', '', 'g')
               .replace('&nbsp;', ' ').replace('&copy;', '©').replace('&middot;', '·')
               .replace('&quot;', '"').replace('&#39;', '''').replace('&lt;', '<')
               .replace('&gt;', '>').replace('&amp;', '&')
               .string_split(chr(10)) AS parts
    FROM pages
), lines AS (
    SELECT page_id, host, place, trim(part, ' ' || chr(9) || chr(13)) AS line
    FROM (SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM shown)
    WHERE line <> ''
), boilerplate AS (
    SELECT host, line, true AS dropped
    FROM lines JOIN (SELECT host, count(*) AS host_pages FROM shown GROUP BY host) USING (host)
    WHERE host <> ''
    GROUP BY host, line, host_pages
    HAVING count(DISTINCT page_id) >= 3 AND count(DISTINCT page_id) / host_pages > 0.05
), cleaned AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL) AS content,
           count(*) AS n_lines, count(dropped) AS n_dropped_lines
    FROM lines LEFT JOIN boilerplate USING (host, line)
    GROUP BY page_id
)
SELECT page_id, host, CASE WHEN parts IS NOT NULL THEN coalesce(content, '') END AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM shown LEFT JOIN cleaned USING (page_id)
