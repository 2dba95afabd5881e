WITH posts AS (
    SELECT DISTINCT *, url.replace('https://twitter.example', '').replace('http://twitter.example', '') AS path
    FROM post_pages
), own_links AS (
    SELECT url, attempt, fetched_at,
        list_filter(
            regexp_extract_all(html, '(?is)<a\s.*?</a>'),
            lambda anchor: regexp_extract(anchor, '(?i)\shref=["'']([^"'']*)', 1).replace('&amp;', '&') = path
        )[1] AS anchor
    FROM posts
)
SELECT url, attempt, fetched_at,
    regexp_extract(coalesce(anchor, ''), '(?is)<span\b.*?</span>').regexp_replace('<[^>]*>', '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&')
        .regexp_replace('^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS stamp_text,
    [try_strptime(regexp_extract(stamp_text, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}'), '%b %d, %Y')::DATE]
        .list_filter(lambda day: day BETWEEN DATE '2022-02-24' AND DATE '2022-12-31')[1] AS event_date
FROM own_links
