-- uses: named_facts
SELECT side, category, row_number() OVER (PARTITION BY side, category ORDER BY count(*) DESC, model)::INT AS position,
    model, count(*) AS units, units / sum(units) OVER (PARTITION BY side, category) AS share,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM named_facts
WHERE side IS NOT NULL AND category IS NOT NULL AND model IS NOT NULL
GROUP BY side, category, model
QUALIFY position <= 5
