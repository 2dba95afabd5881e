-- uses: missing_categories
SELECT c_type, c_eng_name FROM equipment_categories
UNION ALL
SELECT c_type, c_eng_name FROM missing_categories
