-- uses: named_facts
WITH counted AS (
    SELECT side, event_date AS day, count(*) AS facts
    FROM named_facts
    WHERE side IS NOT NULL AND event_date BETWEEN DATE '2022-02-24' AND DATE '2022-12-31'
    GROUP BY ALL
), calendar AS (
    SELECT side, unnest(generate_series(DATE '2022-02-24', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT side FROM counted)
)
SELECT side, day, coalesce(facts, 0) AS units,
    (sum(units) OVER (PARTITION BY side ORDER BY day))::BIGINT AS cumulative_units,
    avg(units) OVER (PARTITION BY side ORDER BY day ROWS 6 PRECEDING) AS mean_7d
FROM calendar LEFT JOIN counted USING (side, day)
