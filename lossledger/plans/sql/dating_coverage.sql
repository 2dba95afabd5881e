-- uses: date_links
WITH lines AS (
    SELECT 'kind' AS section, unnest(['picture', 'post', 'total']) AS item
    UNION ALL SELECT 'method', unnest(['recognition', 'metadata', 'total'])
    UNION ALL SELECT 'attempt', unnest(['1', '2', '3', '4', '5', 'total'])
), members AS (
    SELECT 'kind' AS section, unnest([if(date_source = 'post', 'post', 'picture'), 'total']) AS item, *
    FROM date_links
    UNION ALL
    SELECT 'method', unnest([if(date_source = 'picture', 'recognition', 'metadata'), 'total']), *
    FROM date_links WHERE date_source <> 'post'
    UNION ALL
    SELECT 'attempt', unnest([attempt::VARCHAR, 'total']), * FROM date_links WHERE date_source = 'picture'
)
SELECT section, item, count(link_final) AS links, count(event_date) AS dated,
    100 * links / nullif(max(links) OVER (PARTITION BY section), 0) AS percentage
FROM lines LEFT JOIN members USING (section, item)
GROUP BY section, item
