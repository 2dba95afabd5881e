-- uses: listed_links, resolve_links, apply_corrections
SELECT page_id, block_pos, item_pos, link_pos, equipment_type, category, model,
    coalesce(new_label, action_label) AS action_label, action, unit_count,
    link_original, link_final, producer, country
FROM listed_links
JOIN resolve_links USING (link_original)
LEFT JOIN apply_corrections USING (page_id, block_pos, item_pos, link_pos)
WHERE effect IS DISTINCT FROM 'drop'
