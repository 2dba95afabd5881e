-- uses: page_blocks, loss_lists, evidence_links
WITH counted AS (
    SELECT page_id, url, html,
        (SELECT count(*) FROM page_blocks WHERE page_id = page.page_id) AS blocks,
        (SELECT count(*) FROM page_blocks WHERE page_id = page.page_id AND broken) AS broken_blocks,
        (SELECT count(*) FROM loss_lists WHERE page_id = page.page_id) AS lists,
        (SELECT count(*) FROM loss_lists WHERE page_id = page.page_id AND country = '') AS lists_without_country,
        (SELECT count(*) FROM loss_lists WHERE page_id = page.page_id AND category = '') AS lists_without_category,
        (SELECT count(*) FROM evidence_links WHERE page_id = page.page_id) AS links,
        (SELECT count(*) FROM evidence_links WHERE page_id = page.page_id
            AND action NOT IN ('Destroyed', 'Sunk', 'Abandoned', 'Captured', 'Damaged')) AS unknown_actions
    FROM listing_pages AS page
)
SELECT page_id, url,
    CASE WHEN html IS NULL THEN 'missing' WHEN broken_blocks > 0 THEN 'broken'
         WHEN links = 0 THEN 'empty' ELSE 'ok' END AS status,
    * EXCLUDE (page_id, url, html)
FROM counted
