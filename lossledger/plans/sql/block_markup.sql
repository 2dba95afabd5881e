-- Each page is cut before every h3 and ul; a piece without its own end tag is broken.
WITH cut AS (
    SELECT page_id,
        html.regexp_replace('(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)', '', 'g')
            .regexp_replace('(?i)<(h3|ul)([\s/][^>]*)?>', chr(1) || '\1', 'g')
            .string_split(chr(1))[2:] AS pieces
    FROM listing_pages
), pieces AS (
    SELECT page_id, (generate_subscripts(pieces, 1) - 1)::INT AS block_pos, unnest(pieces) AS piece
    FROM cut
), closed AS (
    SELECT page_id, block_pos, lower(piece[:2]) AS tag,
        regexp_split_to_array(piece[3:], '(?i)</' || tag || '\s*>') AS parts
    FROM pieces
)
SELECT page_id, block_pos, tag, CASE WHEN len(parts) > 1 THEN parts[1] END AS body
FROM closed
