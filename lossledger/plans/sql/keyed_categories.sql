SELECT *, regexp_replace(lower(c_eng_name || c_type), '[^\pL\pN_]', '', 'g') AS category_key
FROM equipment_categories
