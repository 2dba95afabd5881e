-- uses: keyed_records, keyed_models
SELECT model_key, category, model, producer, count(*) OVER (PARTITION BY model_key) AS records,
    producer = '' OR EXISTS (FROM countries_orgs WHERE full_name = producer) AS accepted
FROM keyed_records ANTI JOIN keyed_models USING (model_key)
WHERE model_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY category, model, producer) = 1
