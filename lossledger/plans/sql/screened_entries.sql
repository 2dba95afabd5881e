-- uses: keyed_entries, missing_models
SELECT *,
    CASE WHEN NOT EXISTS (FROM countries_orgs WHERE full_name = country) THEN 'unknown_country'
         WHEN model_key IN (SELECT model_key FROM missing_models WHERE NOT accepted) THEN 'unknown_producer'
    END AS reason
FROM keyed_entries
