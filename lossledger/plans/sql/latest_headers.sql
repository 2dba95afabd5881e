-- uses: header_dates
SELECT url, last_modified, event_date
FROM link_headers JOIN header_dates USING (url, fetched_at)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
