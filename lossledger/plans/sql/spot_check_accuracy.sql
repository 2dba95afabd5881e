-- uses: date_pictures
SELECT coalesce(attempt, 6) AS attempt, count(*) AS checked, checked - count(event_date) AS undated,
    count(*) FILTER (event_date = checked_date) AS correct,
    count(*) FILTER (
        event_date <> checked_date AND strftime(event_date, '%Y%m%d') = strftime(checked_date, '%Y%d%m')
    ) AS swapped,
    checked - undated - correct - swapped AS wrong, correct / nullif(count(event_date), 0) AS accuracy
FROM picture_files LEFT JOIN date_pictures USING (url)
WHERE checked_date IS NOT NULL
GROUP BY 1
