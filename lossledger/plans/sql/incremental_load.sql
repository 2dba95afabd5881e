-- uses: screened_entries, new_entries, keyed_models, missing_models, date_links, logged_keys
WITH members AS (
    SELECT model_key, arg_min(series_number, id) AS spelling FROM keyed_models GROUP BY model_key
    UNION ALL SELECT model_key, model FROM missing_models
), units AS (
    SELECT *, unnest(range(unit_count))
    FROM screened_entries SEMI JOIN new_entries USING (page_id, block_pos, item_pos, link_pos)
    WHERE reason IS NULL
)
SELECT 1::BIGINT AS conflict_id, country, action AS impact_type, category, spelling AS model,
    'ledger' AS source_name, link_original AS source_link_original, link_final AS source_link_final, event_date
FROM units JOIN members USING (model_key) LEFT JOIN date_links USING (link_final)
WHERE regexp_replace(lower(country || category || spelling || link_original || action), '[^\pL\pN_]', '', 'g')
    NOT IN (SELECT entry_key FROM logged_keys)
