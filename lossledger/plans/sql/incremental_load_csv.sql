-- uses: keyed_records, keyed_categories, keyed_models, new_categories_legacy, new_models_legacy, named_facts
WITH categories AS (
    SELECT category_key, arg_min(c_eng_name, id) AS category_name FROM keyed_categories GROUP BY category_key
    UNION ALL SELECT category_key, c_eng_name FROM new_categories_legacy
), models AS (
    SELECT model_key, arg_min(series_number, id) AS model_name FROM keyed_models GROUP BY model_key
    UNION ALL SELECT model_key, model FROM new_models_legacy WHERE accepted
)
SELECT 1::BIGINT AS conflict_id, country, impact_type, category_name AS category, model_name AS model,
    'ledger' AS source_name, link AS source_link_original, link AS source_link_final, DATE '2022-02-24' AS event_date
FROM keyed_records
JOIN categories USING (category_key)
JOIN models USING (model_key)
SEMI JOIN countries_orgs ON full_name = country
ANTI JOIN named_facts USING (loss_key)
WHERE link IS NOT NULL AND impact_type IS NOT NULL
QUALIFY file_name = min(file_name) OVER (PARTITION BY loss_key)
