SELECT fact.*, full_name AS side, c_type AS bucket, c_eng_name AS category, series_number AS model,
    lower(full_name || c_eng_name || series_number || source_link_original)
        .regexp_replace('[^\pL\pN_]', '', 'g') AS loss_key,
    loss_key || regexp_replace(lower(impact_type), '[^\pL\pN_]', '', 'g') AS entry_key
FROM daily_losses_log AS fact
LEFT JOIN countries_orgs ON countries_orgs.id = impacted_side_id
LEFT JOIN equipment_categories ON equipment_categories.id = equipment_category
LEFT JOIN equipment_types ON equipment_types.id = equipment_type
