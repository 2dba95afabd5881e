WITH fetches AS (
    SELECT DISTINCT url, fetched_at,
        html.regexp_replace('(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)', '', 'g')
            .regexp_extract('<[^>]*\s(?i:id)=["'']main-image["''][^>]*>')
            .regexp_extract('(?i)\ssrc=("[^"]*"|''[^'']*'')', 1) AS quoted
    FROM landing_pages
)
SELECT url, fetched_at,
    (nullif(quoted, '')[2:-2])
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')
        .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS main_image
FROM fetches
