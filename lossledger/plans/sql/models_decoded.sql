SELECT model.id, c_eng_name AS category_l2_eng_encoded, series_number,
    if(country_of_origin_id IS NULL, '', full_name) AS country_of_origin_name
FROM equipment_types AS model
LEFT JOIN equipment_categories AS category ON category.id = category_type_id
LEFT JOIN countries_orgs AS country ON country.id = country_of_origin_id
