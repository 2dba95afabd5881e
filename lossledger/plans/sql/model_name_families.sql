-- uses: extract_entries
WITH RECURSIVE names AS (
    SELECT regexp_replace(lower(model), '[^\pL\pN_]', '', 'g') AS name_key, bool_or(in_warehouse) AS stored
    FROM (
        SELECT model, false AS in_warehouse FROM extract_entries
        UNION SELECT series_number, true FROM equipment_types
    )
    WHERE name_key <> ''
    GROUP BY name_key
), slips AS (
    SELECT one.name_key AS a, other.name_key AS b
    FROM names AS one
    JOIN names AS other ON regexp_replace(one.name_key, '\D', '', 'g') = regexp_replace(other.name_key, '\D', '', 'g')
    WHERE list_bool_or([
        one.name_key[:kept] = other.name_key[:kept] AND (
            one.name_key[kept + 2:] IN (other.name_key[kept + 1:], other.name_key[kept + 2:])
            OR one.name_key[kept + 1:] = other.name_key[kept + 2:])
        FOR kept IN generate_series(0, length(one.name_key))
    ])
), reach (name_key, origin) AS (
    SELECT name_key, name_key FROM names
    UNION SELECT b, origin FROM reach JOIN slips ON a = name_key
)
SELECT name_key, family, count(*) OVER (PARTITION BY family) AS family_size, stored
FROM (SELECT name_key, min(origin) AS family FROM reach GROUP BY name_key) JOIN names USING (name_key)
