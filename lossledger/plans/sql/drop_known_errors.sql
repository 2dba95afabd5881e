-- uses: evidence_links, extract_entries
SELECT page_id, block_pos, item_pos, link_pos, link_original, action_label
FROM evidence_links SEMI JOIN extract_entries USING (page_id, block_pos, item_pos, link_pos)
