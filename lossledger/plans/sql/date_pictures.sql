-- uses: latest_readings, latest_headers
WITH stamped AS (
    SELECT url, 'picture' AS date_source, attempt, recognized_text, readings[1] AS event_date
    FROM latest_readings
    WHERE len(readings) > 0
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1
)
FROM stamped
UNION ALL
SELECT url, 'metadata', 6, last_modified, event_date
FROM (SELECT url FROM ocr_texts UNION SELECT url FROM link_headers EXCEPT SELECT url FROM stamped)
LEFT JOIN latest_headers USING (url)
