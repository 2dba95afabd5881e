-- uses: named_facts
SELECT (4 - grouping(side) - grouping(bucket) - grouping(category) - grouping(model))::INT AS level,
    side, bucket, category, model, count(*) AS units,
    count(*) FILTER (impact_type ILIKE 'destroyed') AS destroyed,
    count(*) FILTER (impact_type ILIKE 'sunk') AS sunk,
    count(*) FILTER (impact_type ILIKE 'abandoned') AS abandoned,
    count(*) FILTER (impact_type ILIKE 'captured') AS captured,
    count(*) FILTER (impact_type ILIKE 'damaged') AS damaged,
    units - destroyed - sunk - abandoned - captured - damaged AS other
FROM named_facts
GROUP BY ROLLUP (side, bucket, category, model)
