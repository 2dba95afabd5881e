-- uses: date_pictures, latest_readings, latest_headers
WITH early AS (
    SELECT url, attempt, [day FOR day IN readings IF day <= DATE '2022-05-25'][1] AS day FROM latest_readings
    UNION ALL
    SELECT url, 6, event_date FROM latest_headers WHERE event_date <= DATE '2022-05-25'
), earlier_run AS (
    SELECT url, min(attempt) AS first_attempt, arg_min(day, attempt) AS old_date
    FROM early WHERE day IS NOT NULL GROUP BY url
)
SELECT url, if(old_date IS NULL, 'gained', 'moved') AS change_type,
    coalesce(first_attempt, 6) AS old_attempt, old_date, attempt AS new_attempt, event_date AS new_date
FROM date_pictures LEFT JOIN earlier_run USING (url)
WHERE old_date IS DISTINCT FROM event_date
