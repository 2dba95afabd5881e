-- uses: keyed_entries, keyed_models
SELECT page_id, block_pos, item_pos, link_pos,
    (SELECT min(id) FROM countries_orgs WHERE full_name = country) AS side_id,
    (SELECT min(id) FROM equipment_categories WHERE c_eng_name = category) AS category_id,
    (SELECT min(id) FROM keyed_models WHERE model_key = entry.model_key) AS model_id
FROM keyed_entries AS entry
