-- uses: named_facts
WITH counted AS (
    SELECT side, date_trunc('month', event_date)::DATE AS event_month,
        date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS units_added
    FROM named_facts
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(units_added) OVER (PARTITION BY side, event_month ORDER BY load_month))::BIGINT AS units_known,
    units_known / sum(units_added) OVER (PARTITION BY side, event_month) AS completeness
FROM counted
