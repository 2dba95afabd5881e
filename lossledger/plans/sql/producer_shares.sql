-- uses: named_facts, models_decoded
WITH counted AS (
    SELECT side, date_trunc('month', event_date)::DATE AS month, country_of_origin_name AS producer, count(*) AS units
    FROM named_facts LEFT JOIN models_decoded ON id = equipment_type
    GROUP BY ALL
)
SELECT *, units / sum(units) OVER (PARTITION BY side, month) AS share FROM counted
