-- uses: governed_lists
WITH cut AS (
    SELECT * EXCLUDE (body), regexp_split_to_array(body, '(?i)<li\b[^>]*>')[2:] AS pieces
    FROM governed_lists
), items AS (
    SELECT * EXCLUDE (pieces), (generate_subscripts(pieces, 1) - 1)::INT AS item_pos,
        regexp_split_to_array(unnest(pieces), '(?i)</li\s*>')[1] AS body
    FROM cut
), seen AS (
    SELECT *,
        body.regexp_replace('<[^>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')
            .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text,
        body.regexp_extract('(?i)<img\b[^>]*>').regexp_extract('(?i)\ssrc=["'']([^"'']*)', 1) AS flag
    FROM items
)
SELECT *,
    (CASE WHEN contains(text, ':') THEN split_part(text, ':', 1) ELSE text[:-2] END)[instr(text, ' ') + 1:] AS written,
    regexp_extract_all(written, '\pL+|\PL+')
        .list_transform(lambda run: upper(run[1]) || lower(run[2:]))
        .array_to_string('').replace('''', '') AS model,
    CASE WHEN flag ILIKE '%soviet%' AND flag ILIKE '%union%' THEN 'USSR'
         WHEN flag ILIKE '%russia%' THEN 'Russian Federation'
         WHEN flag ILIKE '%belarus%' THEN 'Belarus'
         WHEN flag ILIKE '%italy%' THEN 'Italy'
         WHEN flag ILIKE '%czech%' AND flag ILIKE '%republic%' THEN 'Czechia'
         WHEN flag ILIKE '%israel%' THEN 'Israel'
         WHEN flag ILIKE '%poland%' THEN 'Poland'
         WHEN flag ILIKE '%ukraine%' THEN 'Ukraine'
         WHEN flag ILIKE '%britain%' OR flag ILIKE '%united%' AND flag ILIKE '%kingdom%' THEN 'United Kingdom'
         WHEN flag ILIKE '%united%' AND flag ILIKE '%states%' THEN 'United States'
         WHEN flag ILIKE '%turkey%' THEN 'Turkey'
         WHEN flag ILIKE '%germany%' THEN 'Germany'
         ELSE '' END AS producer
FROM seen
