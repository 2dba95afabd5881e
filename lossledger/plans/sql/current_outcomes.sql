-- uses: named_facts
SELECT loss_key, loaded_at, impact_type, count(*) AS units,
    min(loaded_at) OVER (
        PARTITION BY loss_key ORDER BY loaded_at RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS superseded_at,
    superseded_at IS NULL AS is_current
FROM named_facts
WHERE loss_key IS NOT NULL AND impact_type IS NOT NULL
GROUP BY loss_key, loaded_at, impact_type
