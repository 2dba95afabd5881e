-- uses: extract_entries
SELECT DISTINCT category AS c_eng_name, equipment_type AS c_type
FROM extract_entries ANTI JOIN equipment_categories ON c_eng_name = category
