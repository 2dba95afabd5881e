SELECT event_date, count(*) AS units, (event_date BETWEEN DATE '2022-02-24' AND DATE '2022-12-31') IS TRUE AS valid
FROM daily_losses_log
GROUP BY event_date
