-- uses: scan_entries_csv
WITH titled AS (
    SELECT *, list_transform([category, model, producer], lambda name:
        regexp_extract_all(name, '\pL+|\PL+')
            .list_transform(lambda run: upper(run[1]) || lower(run[2:])).array_to_string('')) AS titles
    FROM scan_entries_csv
    WHERE status = 'ok'
), renamed AS (
    SELECT *, list_transform([coalesce(titles[3], ''), country], lambda name:
        CASE WHEN name LIKE '%Soviet Union%' THEN 'USSR' WHEN name LIKE '%Russia%' THEN 'Russian Federation'
             WHEN name LIKE '%Czech Republic%' THEN 'Czechia' ELSE name END) AS countries
    FROM titled
)
SELECT file_name, line_no,
    CASE WHEN category ILIKE '%engineer%' THEN 'Engineering'
         WHEN regexp_matches(category, '(?i)communication|radar|jammer') THEN 'Communication'
         WHEN regexp_matches(category, '(?i)logistic|truck') THEN 'Logistics'
         WHEN category ILIKE '%medical%' THEN 'Medical'
         WHEN category IS NOT NULL THEN 'Battle' END AS equipment_type,
    titles[1] AS category, replace(titles[2], '''', '') AS model, countries[1] AS producer,
    countries[2] AS country, replace(action, ',', '') AS impact_type, link
FROM renamed
