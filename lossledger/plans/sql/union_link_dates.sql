-- uses: date_pictures, date_posts
SELECT url AS link_final, * EXCLUDE (url) FROM date_pictures WHERE url NOT LIKE '%twitter%'
UNION ALL
SELECT url, 'post', * EXCLUDE (url) FROM date_posts WHERE url LIKE '%twitter%'
