-- uses: extract_entries
SELECT page_id, block_pos, item_pos, link_pos,
    coalesce(sum(unit_count) OVER (
        PARTITION BY page_id ORDER BY category, model, action_label, link_original, block_pos, item_pos, link_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS first_row
FROM extract_entries
