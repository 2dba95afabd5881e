-- uses: extract_entries, date_links
WITH possible AS (
    SELECT link_final AS url, date_source = 'post' AS post, unnest(generate_series(1, attempt))::INT AS attempt
    FROM date_links
), made AS (
    SELECT url, true, attempt FROM post_pages
    UNION SELECT url, false, attempt FROM ocr_texts WHERE attempt <= 5
    UNION SELECT url, false, 6 FROM link_headers
), owed AS (
    SELECT url AS link_final, min(attempt) AS next_attempt FROM (FROM possible EXCEPT FROM made) GROUP BY url
)
SELECT
    CASE WHEN link_final IS NULL THEN 'landing' WHEN next_attempt IS NULL THEN 'manual'
         WHEN date_source = 'post' THEN 'post' WHEN next_attempt = 6 THEN 'header' ELSE 'ocr' END AS task,
    coalesce(link_final, link_original) AS url, next_attempt, count(*) AS entries, sum(unit_count)::BIGINT AS units
FROM extract_entries LEFT JOIN date_links USING (link_final) LEFT JOIN owed USING (link_final)
WHERE event_date IS NULL
GROUP BY ALL
