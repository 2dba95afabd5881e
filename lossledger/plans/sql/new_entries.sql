-- uses: keyed_entries, logged_keys
SELECT page_id, block_pos, item_pos, link_pos, entry_key, equipment_type, category, model, action_label,
    action, unit_count, link_original, link_final, producer, country
FROM keyed_entries ANTI JOIN logged_keys USING (entry_key)
QUALIFY rank() OVER (PARTITION BY entry_key ORDER BY fetched_at, page_id) = 1
