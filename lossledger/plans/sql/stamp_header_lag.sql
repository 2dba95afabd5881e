-- uses: date_pictures, latest_headers
WITH lags AS (
    SELECT lower(split_part(split_part(url, '://', 2), '/', 1)) AS host,
        (header.event_date - picture.event_date)::INT AS lag
    FROM date_pictures AS picture JOIN latest_headers AS header USING (url)
    WHERE date_source = 'picture' AND header.event_date IS NOT NULL
)
SELECT host, count(*) AS pictures, count(*) FILTER (lag = 0) AS same_day, count(*) FILTER (lag < 0) AS negative,
    avg(lag) AS mean_lag, quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.9) AS p90_lag
FROM lags
GROUP BY host
