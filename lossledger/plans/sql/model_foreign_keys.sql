-- uses: missing_models
SELECT model_key, (SELECT min(id) FROM equipment_categories WHERE c_eng_name = category) AS category_type_id,
    country_of_origin_id
FROM missing_models
WHERE accepted
