-- uses: landing_images, post_dates
WITH tries AS (
    SELECT 'landing' AS kind, url, fetched_at, main_image AS picture_url,
        coalesce(main_image NOT IN ('', 'https://i.picvault.example/static/removed.png'), false) AS worked
    FROM landing_images
    UNION ALL SELECT 'post', url, fetched_at, NULL, stamp_text <> '' FROM post_dates
    UNION ALL SELECT 'picture', url, fetched_at, url, text IS NOT NULL FROM ocr_texts
), last_good AS (
    FROM tries WHERE worked QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC) = 1
)
SELECT kind, url, last_good.fetched_at AS last_good_at, min(later.fetched_at) AS failing_since,
    count(DISTINCT later.fetched_at) AS failures, last_good.picture_url,
    (SELECT count(*) FROM daily_losses_log WHERE url IN (source_link_original, source_link_final)) AS units
FROM last_good JOIN tries AS later USING (kind, url)
WHERE later.fetched_at > last_good.fetched_at
GROUP BY kind, url, last_good.fetched_at, last_good.picture_url
