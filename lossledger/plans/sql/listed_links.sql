-- uses: item_markup
WITH found AS (
    SELECT * EXCLUDE (body, text), regexp_extract_all(body, '(?is)<a\s([^>]*\s)?href=.*?</a>') AS anchors
    FROM item_markup
), anchors AS (
    SELECT * EXCLUDE (anchors), (generate_subscripts(anchors, 1) - 1)::INT AS link_pos, unnest(anchors) AS anchor
    FROM found
), labelled AS (
    SELECT * EXCLUDE (anchor),
        anchor.regexp_extract('(?i)\shref=("[^"]*"|''[^'']*'')', 1)[2:-2]
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')
            .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS link_original,
        anchor.regexp_replace('<[^>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&') AS link_text,
        trim(link_text, ' ()').replace('''', '') AS action_label
    FROM anchors
)
SELECT *,
    CASE WHEN regexp_matches(action_label, '(?i)destroyed|burned') THEN 'Destroyed'
         WHEN regexp_matches(action_label, '(?i)sunk|scuttled') THEN 'Sunk'
         WHEN instr(lower(action_label), 'captured') BETWEEN 1 AND instr(lower(action_label), 'abandoned')
             THEN 'Abandoned'
         WHEN action_label ILIKE '%captured%' THEN 'Captured'
         WHEN action_label ILIKE '%abandoned%' THEN 'Abandoned'
         WHEN action_label ILIKE '%damaged%' THEN 'Damaged'
         ELSE action_label END AS action,
    greatest(len(regexp_extract_all(action_label, '(^[0-9]*[ ,])|([, ][0-9]*[ ,])')), 1)::INT AS unit_count
FROM labelled
