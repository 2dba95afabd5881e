-- uses: listed_links, landing_targets
SELECT DISTINCT link_original,
    CASE WHEN link_original LIKE '%twitter%' THEN 'post'
         WHEN right(link_original, 6) LIKE '%.%' THEN 'image'
         ELSE 'landing' END AS route,
    CASE WHEN route = 'landing' THEN target ELSE link_original END AS link_final
FROM listed_links LEFT JOIN landing_targets ON url = link_original
