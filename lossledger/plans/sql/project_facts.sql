-- uses: extract_entries, fact_foreign_keys, date_links
SELECT 1::BIGINT AS conflict_id, side_id AS impacted_side_id, action AS impact_type,
    category_id AS equipment_category, model_id AS equipment_type, 'ledger' AS source_name,
    link_original AS source_link_original, link_final AS source_link_final, event_date
FROM (SELECT *, unnest(range(unit_count)) FROM extract_entries)
JOIN fact_foreign_keys USING (page_id, block_pos, item_pos, link_pos)
LEFT JOIN date_links USING (link_final)
WHERE side_id IS NOT NULL AND category_id IS NOT NULL AND model_id IS NOT NULL
