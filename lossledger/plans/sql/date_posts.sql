-- uses: post_dates
WITH latest AS (
    FROM post_dates QUALIFY row_number() OVER (PARTITION BY url, attempt ORDER BY fetched_at DESC) = 1
), chosen AS (
    FROM latest
    WHERE attempt = 3 OR attempt IN (1, 2) AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1
)
SELECT url, coalesce(attempt, 3) AS attempt, stamp_text AS recognized_text, event_date
FROM (SELECT DISTINCT url FROM post_pages) LEFT JOIN chosen USING (url)
