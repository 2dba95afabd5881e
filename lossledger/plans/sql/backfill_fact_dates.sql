-- uses: date_pictures, date_posts
WITH found AS (
    SELECT url, event_date FROM date_posts WHERE url LIKE '%twitter%'
    UNION ALL SELECT url, event_date FROM date_pictures WHERE url NOT LIKE '%twitter%'
)
SELECT source_link_final, found.event_date, count(*) AS facts_updated
FROM daily_losses_log AS fact JOIN found ON url = source_link_final
WHERE fact.event_date IS NULL AND found.event_date IS NOT NULL
GROUP BY ALL
