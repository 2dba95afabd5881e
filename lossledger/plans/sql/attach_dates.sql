-- uses: extract_entries, date_links
SELECT page_id, block_pos, item_pos, link_pos, link_final, date_source, attempt, recognized_text, event_date
FROM extract_entries LEFT JOIN date_links USING (link_final)
