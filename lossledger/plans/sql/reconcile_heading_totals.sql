-- uses: heading_totals, extract_entries, governed_lists
WITH governed AS (
    SELECT page_id, owner_pos, category_pos, action, unit_count
    FROM extract_entries JOIN governed_lists USING (page_id, block_pos)
)
SELECT heading.page_id, block_pos, measure, subject, n AS stated,
    coalesce(sum(unit_count), 0)::BIGINT AS counted, counted - n AS difference
FROM heading_totals AS heading
LEFT JOIN governed ON governed.page_id = heading.page_id AND block_pos IN (owner_pos, category_pos)
    AND (measure = 'total' OR lower(action) = lower(measure))
GROUP BY heading.page_id, block_pos, measure, subject, n
