-- uses: new_categories_legacy, new_models_legacy
SELECT 'equipment_categories' AS table_name, category_key AS member_key, records FROM new_categories_legacy
UNION ALL
SELECT 'equipment_types', model_key, records FROM new_models_legacy
