-- uses: block_markup, page_blocks
WITH headings AS (
    SELECT page_id, block_pos,
        CASE WHEN text NOT ILIKE '%of which%' THEN NULL
             WHEN text ILIKE '%russia%' THEN 'Russian Federation'
             WHEN text ILIKE '%ukraine%' THEN 'Ukraine' END AS side,
        CASE WHEN regexp_matches(text, '^.*\(\d.*of which')
             THEN regexp_extract(text, '^(.*?)[\s\p{Z}]*\(\d', 1) END AS title
    FROM page_blocks
    WHERE tag = 'h3'
)
SELECT list.page_id, list.block_pos, list.body,
    sides.block_pos AS owner_pos, coalesce(sides.side, '') AS country,
    CASE WHEN list.block_pos - titles.block_pos <= 4 THEN titles.block_pos END AS category_pos,
    CASE WHEN category_pos IS NULL THEN '' ELSE
        regexp_extract_all(titles.title, '\pL+|\PL+')
            .list_transform(lambda run: upper(run[1]) || lower(run[2:]))
            .array_to_string('').replace('''', '') END AS category,
    CASE WHEN category ILIKE '%engineer%' THEN 'Engineering'
         WHEN regexp_matches(category, '(?i)communication|radar|jammer') THEN 'Communication'
         WHEN regexp_matches(category, '(?i)logistic|truck') THEN 'Logistics'
         WHEN category ILIKE '%medical%' THEN 'Medical'
         ELSE 'Battle' END AS equipment_type
FROM block_markup AS list
ASOF LEFT JOIN (FROM headings WHERE side IS NOT NULL) AS sides
    ON list.page_id = sides.page_id AND list.block_pos > sides.block_pos
ASOF LEFT JOIN (FROM headings WHERE title IS NOT NULL) AS titles
    ON list.page_id = titles.page_id AND list.block_pos > titles.block_pos
WHERE list.tag = 'ul' AND regexp_matches(list.body, '(?i)^\s*<li\b[^>]*>\s*<(img|span)\b')
