-- uses: keyed_models
SELECT id, series_number, first(id) OVER spellings AS survivor_id, first(series_number) OVER spellings AS survivor_name,
    (SELECT count(*) FROM daily_losses_log WHERE equipment_type = id) AS facts_moved
FROM keyed_models
WHERE model_key IS NOT NULL
WINDOW spellings AS (PARTITION BY model_key ORDER BY id)
QUALIFY id <> survivor_id
