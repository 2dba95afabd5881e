-- uses: extract_entries, date_pictures, date_posts
WITH links AS (SELECT DISTINCT link_final FROM extract_entries)
SELECT link_final, 'post' AS date_source, coalesce(attempt, 3) AS attempt, recognized_text, event_date
FROM links LEFT JOIN date_posts ON url = link_final
WHERE link_final LIKE '%twitter%'
UNION ALL
SELECT link_final, coalesce(date_source, 'metadata'), coalesce(attempt, 6), recognized_text, event_date
FROM links LEFT JOIN date_pictures ON url = link_final
WHERE link_final NOT LIKE '%twitter%'
