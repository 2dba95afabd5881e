-- uses: heading_totals, page_blocks
WITH headlines AS (
    SELECT page_id, n AS stated,
        CASE WHEN text ILIKE '%russia%' THEN 'Russian Federation'
             WHEN text ILIKE '%ukraine%' THEN 'Ukraine' END AS country
    FROM heading_totals JOIN page_blocks USING (page_id, block_pos)
    WHERE measure = 'total' AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, country ORDER BY block_pos) = 1
)
SELECT page_id, country, url, fetched_at, stated, stated - lag(stated) OVER listing AS increase,
    (fetched_at::DATE - lag(fetched_at::DATE) OVER listing)::INT AS days
FROM headlines JOIN listing_pages USING (page_id)
WINDOW listing AS (PARTITION BY url, country ORDER BY fetched_at, page_id)
