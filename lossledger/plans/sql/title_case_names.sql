-- uses: scan_entries_csv
SELECT name, count(*) AS uses,
    regexp_extract_all(name, '\pL+|\PL+')
        .list_transform(lambda run: upper(run[1]) || lower(run[2:])).array_to_string('') AS titled
FROM (SELECT unnest([category, model, producer]) AS name FROM scan_entries_csv)
WHERE name IS NOT NULL
GROUP BY name
