-- uses: block_markup
SELECT page_id, block_pos, tag, body IS NULL AS broken,
    body.regexp_replace('<[^>]*>', '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')
        .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text
FROM block_markup
