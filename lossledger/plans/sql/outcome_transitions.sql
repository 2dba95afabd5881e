-- uses: current_outcomes
SELECT earlier.impact_type AS from_outcome, later.impact_type AS to_outcome, count(*) AS transitions,
    avg(epoch(later.loaded_at - earlier.loaded_at)) / 86400 AS mean_days,
    transitions / sum(transitions) OVER (PARTITION BY from_outcome) AS share
FROM current_outcomes AS earlier
JOIN current_outcomes AS later ON later.loss_key = earlier.loss_key AND later.loaded_at = earlier.superseded_at
WHERE earlier.impact_type <> later.impact_type
GROUP BY 1, 2
