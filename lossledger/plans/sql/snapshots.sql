-- uses: extract_entries
SELECT url, page_id, fetched_at, row_number() OVER listing AS ordinal,
    lag(page_id) OVER listing AS previous_page_id, lead(fetched_at) OVER listing AS next_fetched_at
FROM listing_pages SEMI JOIN extract_entries USING (page_id)
WINDOW listing AS (PARTITION BY url ORDER BY fetched_at, page_id)
