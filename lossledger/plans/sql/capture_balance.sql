-- uses: named_facts
WITH seen_by_both AS (
    SELECT unnest(['Russian Federation', 'Ukraine']) AS party, side AS loser, category, impact_type
    FROM named_facts
    WHERE side IN ('Russian Federation', 'Ukraine')
)
SELECT party AS side, category, count(*) FILTER (loser = party) AS lost,
    count(*) FILTER (loser <> party AND impact_type ILIKE 'captured') AS gained, gained - lost AS net
FROM seen_by_both
GROUP BY party, category
