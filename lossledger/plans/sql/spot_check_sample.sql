-- uses: date_pictures
SELECT url, row_number() OVER (ORDER BY sha256('1:' || url))::INT AS position, attempt, recognized_text, event_date
FROM date_pictures
WHERE date_source = 'picture'
QUALIFY position <= 100
