-- uses: keyed_records, keyed_categories
SELECT category_key, min(category) AS c_eng_name, arg_min(equipment_type, category) AS c_type, count(*) AS records
FROM keyed_records ANTI JOIN keyed_categories USING (category_key)
WHERE category IS NOT NULL
GROUP BY category_key
