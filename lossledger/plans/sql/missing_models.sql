-- uses: keyed_entries, keyed_models
WITH unseen AS (
    SELECT model_key, category, model, producer,
        (SELECT min(id) FROM countries_orgs WHERE full_name = producer AND producer <> '') AS country_of_origin_id
    FROM keyed_entries ANTI JOIN keyed_models USING (model_key)
    QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY category, model, producer) = 1
)
SELECT *, producer = '' OR country_of_origin_id IS NOT NULL AS accepted FROM unseen
