-- uses: landing_targets
WITH RECURSIVE walks AS (
    SELECT url, url AS place, [url] AS visited, false AS arrived, false AS looped FROM landing_targets
    UNION ALL
    SELECT walks.url, target, list_append(visited, target),
        target LIKE '%twitter%' OR right(target, 6) LIKE '%.%', list_contains(visited, target)
    FROM walks JOIN landing_targets AS page ON page.url = place
    WHERE target IS NOT NULL AND NOT arrived AND NOT looped
)
SELECT url, CASE WHEN arrived THEN 'resolved' WHEN looped THEN 'cycle' ELSE 'dead_end' END AS status,
    CASE WHEN arrived THEN place END AS link_final, CASE WHEN status <> 'cycle' THEN len(visited) - 1 END::INT AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(visited) DESC) = 1
