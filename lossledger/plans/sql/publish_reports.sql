-- uses: loss_report, current_entries
WITH listings AS (SELECT DISTINCT url, page_id FROM current_entries)
SELECT url, 0::BIGINT AS record_no, [
    '', 'Equipment Type', 'Equipment Category', 'Equipment Model', 'Action ID & Types', 'Action Type', 'Number of IDs',
    'Source Link Original', 'Source Link Final', 'Equipment Producer', 'Impacted Country', 'Attempt',
    'Recognized Text', 'Event Date'
] AS fields
FROM listings
UNION ALL
SELECT url, row_index + 1, list_transform([
    row_index::VARCHAR, equipment_type, category, model, action_label, action, unit_count::VARCHAR,
    link_original, link_final, producer, country,
    CASE date_source WHEN 'picture' THEN 'Pic' WHEN 'metadata' THEN 'Pic (meta)' WHEN 'post' THEN 'Tweet' END
        || ': attempt ' || attempt,
    recognized_text, event_date::VARCHAR
], lambda value: coalesce(value, ''))
FROM loss_report JOIN listings USING (page_id)
