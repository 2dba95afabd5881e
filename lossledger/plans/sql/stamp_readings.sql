-- Every valid reading of each recognised text, most trusted first.
WITH texts AS (
    SELECT DISTINCT url, attempt, fetched_at, regexp_replace(text, '[\s\v\x85\p{Z}]', '', 'g') AS recognized_text
    FROM ocr_texts
), tokens AS (
    SELECT *,
        nullif(regexp_extract(recognized_text, replace(
            '\d{1,2}\W\d{1,2}\W(\d{4}|\d{2})|(\d{2}|\d{4})\W\d{1,2}\W\d{1,2}', '\W', '[^\pL\pN_]'
        )), '') AS token,
        regexp_extract(token, '^(\d+)[-/.](\d+)[-/.](\d+)$', ['a', 'b', 'c']) AS field,
        try_cast(field['a'] AS INT) AS a, try_cast(field['b'] AS INT) AS b, try_cast(field['c'] AS INT) AS c,
        c + CASE WHEN length(field['c']) <= 2 THEN 2000 ELSE 0 END AS last_as_year
    FROM texts
)
SELECT url, attempt, fetched_at, recognized_text, token,
    (CASE WHEN length(field['a']) = 4 THEN [[a, c, b], [a, b, c]]
          ELSE [[last_as_year, b, a], [2000 + a, b, c], [if(b <= 12, 2000 + a, 1), c, b], [last_as_year, a, b]] END)
        .list_transform(lambda ymd: try_cast(ymd[1] || '-' || ymd[2] || '-' || ymd[3] AS DATE))
        .list_filter(lambda day: day BETWEEN DATE '2022-02-24' AND DATE '2022-12-31') AS readings
FROM tokens
