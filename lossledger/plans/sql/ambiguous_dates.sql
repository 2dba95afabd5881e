-- uses: date_pictures, latest_readings, latest_headers
SELECT url, token, picture.event_date, list_sort(list_distinct(readings)) AS candidates,
    header.event_date AS header_date,
    coalesce(list_max([day FOR day IN readings IF day <= header.event_date]), picture.event_date) AS suggested_date
FROM date_pictures AS picture
JOIN latest_readings USING (url, attempt)
LEFT JOIN latest_headers AS header USING (url)
WHERE len(list_distinct(readings)) > 1
