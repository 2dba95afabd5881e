-- uses: headline_trend
SELECT url, country, page_id, fetched_at, stated, max(stated) OVER listing AS peak_stated,
    count(*) OVER listing AS snapshots
FROM headline_trend
WINDOW listing AS (PARTITION BY url, country)
QUALIFY row_number() OVER (PARTITION BY url, country ORDER BY fetched_at DESC, page_id DESC) = 1
