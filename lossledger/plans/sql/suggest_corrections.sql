-- uses: listed_links, apply_corrections
WITH links AS (
    SELECT link.*, effect FROM listed_links AS link
    LEFT JOIN apply_corrections USING (page_id, block_pos, item_pos, link_pos)
), splits AS (
    SELECT page_id, head, tail
    FROM links AS head JOIN links AS tail USING (page_id, block_pos, item_pos)
    WHERE tail.link_pos = head.link_pos + 1 AND tail.link_original <> head.link_original
        AND head.action_label LIKE '%,' AND regexp_matches(tail.action_label, '^[^0-9]')
), drafts AS (
    SELECT page_id, 'drop' AS kind, head AS link, NULL AS action_label, NULL AS new_label FROM splits
    UNION ALL
    SELECT page_id, 'patch', tail, lower(tail.action_label), head.action_label || ' ' || tail.action_label FROM splits
)
SELECT kind, link.category, lower(link.model) AS model, link.country, link.link_original, action_label, new_label,
    count(*) AS splits, min(fetched_at) AS first_seen, count(*) FILTER (link.effect IS DISTINCT FROM kind) AS unmended
FROM drafts JOIN listing_pages USING (page_id)
GROUP BY ALL
