-- uses: current_entries
SELECT country, equipment_type, action, count(*) AS entries, sum(unit_count)::BIGINT AS units,
    count(DISTINCT url) AS listings
FROM current_entries
GROUP BY ALL
