-- uses: scan_entries_csv, keyed_records, keyed_categories, keyed_models, new_categories_legacy, new_models_legacy, named_facts
WITH categories AS (
    SELECT category_key, arg_min(c_eng_name, id) AS category_name FROM keyed_categories GROUP BY category_key
    UNION ALL SELECT category_key, c_eng_name FROM new_categories_legacy
), models AS (
    SELECT model_key, arg_min(series_number, id) AS model_name FROM keyed_models GROUP BY model_key
    UNION ALL SELECT model_key, model FROM new_models_legacy WHERE accepted
), placed AS (
    SELECT file_name, line_no,
        CASE WHEN loss_key IN (SELECT loss_key FROM named_facts)
                 OR regexp_replace(lower(country || category_name || model_name || link), '[^\pL\pN_]', '', 'g')
                     IN (SELECT loss_key FROM named_facts) THEN 'logged'
             WHEN file_name > min(file_name) OVER (PARTITION BY loss_key) THEN 'repeated'
             ELSE 'appended' END AS fate
    FROM keyed_records
    JOIN categories USING (category_key)
    JOIN models USING (model_key)
    SEMI JOIN countries_orgs ON full_name = country
    WHERE link IS NOT NULL AND impact_type IS NOT NULL
)
SELECT file_name,
    bool_or(line_no = 0 AND list_has_all(string_split(replace(line, '"', ''), ','), ['Equipment Category',
        'Equipment Type', 'Equipment Producer', 'Impacted Country', 'Action Type', 'Source Link'])) AS header_ok,
    count(status) AS records, count(*) FILTER (status <> 'ok') AS unreadable,
    count(*) FILTER (status = 'ok' AND fate IS NULL) AS rejected, count(*) FILTER (fate = 'logged') AS logged,
    count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'appended') AS appended
FROM legacy_csv_lines
LEFT JOIN scan_entries_csv USING (file_name, line_no)
LEFT JOIN placed USING (file_name, line_no)
GROUP BY file_name
