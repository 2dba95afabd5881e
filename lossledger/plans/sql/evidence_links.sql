-- uses: listed_links
SELECT page_id, block_pos, item_pos, link_pos, action_label, action, unit_count, link_original
FROM listed_links
