-- uses: missing_models, models_decoded
SELECT category, model, producer FROM missing_models WHERE accepted
UNION ALL
SELECT * EXCLUDE (id) FROM models_decoded
