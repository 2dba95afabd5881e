-- uses: landing_images
WITH RECURSIVE links (a, b) AS (
    SELECT url, main_image FROM landing_images
    UNION SELECT source_link_original, source_link_final FROM daily_losses_log
), arcs AS (
    SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b
), reach (url, origin) AS (
    SELECT a, a FROM arcs
    UNION SELECT b, origin FROM reach JOIN arcs ON a = url WHERE origin < b
)
SELECT url, cluster_url, count(*) OVER (PARTITION BY cluster_url) AS cluster_size, neighbours
FROM (SELECT url, min(origin) AS cluster_url FROM reach GROUP BY url)
JOIN (SELECT a AS url, count(*) AS neighbours FROM arcs GROUP BY a) USING (url)
