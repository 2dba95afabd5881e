-- uses: page_blocks
WITH shapes AS (
    SELECT page_id, block_pos, unnest([
        regexp_extract(text, '^(.*?) - (\d{1,18}), of which:?( .*|)$', ['name', 'total', 'rest']),
        regexp_extract(text, '^(.*?) \((\d{1,18}), of which:?( .*|)\)$', ['name', 'total', 'rest'])
    ], recursive := true)
    FROM page_blocks
    WHERE tag = 'h3'
), headings AS (
    SELECT *, string_split('total:' || total || ',' || rest, ',') AS pieces
    FROM shapes
    WHERE total <> ''
    QUALIFY row_number() OVER (PARTITION BY page_id, block_pos ORDER BY length(name)) = 1
), pairs AS (
    SELECT page_id, block_pos, name, generate_subscripts(pieces, 1) AS place,
        regexp_extract(
            unnest(pieces), '^[\s\p{Z}]*([^:]*?)[\s\p{Z}]*:[\s\p{Z}]*(\d{1,18})[\s\p{Z}]*$', ['measure', 'n']
        ) AS pair
    FROM headings
)
SELECT page_id, block_pos,
    name.regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
        .replace('(MRAP) ', '').regexp_replace(' And |, ', ' and ', 'g') AS subject,
    pair.measure AS measure, pair.n::BIGINT AS n
FROM pairs
WHERE pair.n <> ''
QUALIFY row_number() OVER (PARTITION BY page_id, block_pos, pair.measure ORDER BY place DESC) = 1
