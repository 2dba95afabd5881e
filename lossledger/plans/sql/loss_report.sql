-- uses: extract_entries, date_links
SELECT page_id,
    row_number() OVER (
        PARTITION BY page_id ORDER BY category, model, action_label, link_original, block_pos, item_pos, link_pos
    ) - 1 AS row_index,
    equipment_type, category, model, action_label, action, unit_count, link_original, link_final,
    producer, country, date_source, attempt, recognized_text, event_date
FROM (SELECT *, unnest(range(unit_count)) FROM extract_entries) LEFT JOIN date_links USING (link_final)
