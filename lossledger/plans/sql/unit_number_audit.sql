-- uses: item_markup, evidence_links
WITH items AS (
    SELECT page_id, block_pos, item_pos, model, try_cast(regexp_extract(text, '^\d+') AS BIGINT) AS stated
    FROM item_markup
    WHERE length(regexp_extract(text, '^\d+')) BETWEEN 1 AND 9
), runs AS (
    SELECT *, unnest(action_label.regexp_extract('^([0-9, ]|and)*').regexp_extract_all('\d+')) AS run
    FROM evidence_links
), numbers AS (
    SELECT page_id, block_pos, item_pos, run::BIGINT AS number, count(*) AS uses
    FROM runs WHERE length(run) <= 9 GROUP BY ALL
)
SELECT page_id, block_pos, item_pos, model, stated,
    stated - count(*) FILTER (number BETWEEN 1 AND stated) AS missing,
    count(*) FILTER (uses > 1) AS repeated,
    count(*) FILTER (number NOT BETWEEN 1 AND stated) AS excess
FROM items LEFT JOIN numbers USING (page_id, block_pos, item_pos)
GROUP BY page_id, block_pos, item_pos, model, stated
HAVING missing + repeated + excess > 0
