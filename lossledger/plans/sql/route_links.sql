-- uses: listed_links, resolve_links
SELECT link_original, count(*) AS links, route
FROM listed_links JOIN resolve_links USING (link_original)
GROUP BY ALL
