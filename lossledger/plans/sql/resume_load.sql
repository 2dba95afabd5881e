-- uses: load_counts
WITH stored AS (
    SELECT 'countries_orgs' AS table_name, count(*) AS rows_before FROM countries_orgs
    UNION ALL SELECT 'equipment_categories', count(*) FROM equipment_categories
    UNION ALL SELECT 'equipment_types', count(*) FROM equipment_types
    UNION ALL SELECT 'daily_losses_log', count(*) FROM daily_losses_log
)
SELECT table_name, rows_before, coalesce(rows_added, 0) AS rows_added,
    rows_before + coalesce(rows_added, 0) AS rows_after, 0::BIGINT AS rows_added_again
FROM stored LEFT JOIN load_counts USING (table_name)
