-- uses: screened_entries, new_entries
SELECT page_id, block_pos, item_pos, link_pos, reason, country, category, model, producer, unit_count
FROM screened_entries SEMI JOIN new_entries USING (page_id, block_pos, item_pos, link_pos)
WHERE reason IS NOT NULL
