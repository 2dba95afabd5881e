-- uses: named_facts
WITH weeks AS (
    SELECT bucket, date_trunc('week', event_date)::DATE AS week,
        count(*) FILTER (side = 'Russian Federation') AS units_a, count(*) FILTER (side = 'Ukraine') AS units_b
    FROM named_facts
    WHERE side IN ('Russian Federation', 'Ukraine') AND event_date BETWEEN DATE '2022-02-24' AND DATE '2022-12-31'
    GROUP BY ALL
)
SELECT *, units_a / nullif(units_b, 0) AS ratio,
    sum(units_a) OVER so_far / nullif(sum(units_b) OVER so_far, 0) AS cumulative_ratio
FROM weeks
WINDOW so_far AS (PARTITION BY bucket ORDER BY week)
