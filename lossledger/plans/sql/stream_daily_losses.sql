-- uses: named_facts
SELECT side, event_date, impact_type, count(*) AS units,
    count(*) FILTER (loaded_at::DATE - event_date > 7) AS late_units, max(loaded_at) AS last_loaded_at
FROM named_facts
GROUP BY ALL
