WITH cells (table_name, column_name, is_null) AS (
    SELECT 'countries_orgs', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM countries_orgs) ON COLUMNS(*))
    UNION ALL
    SELECT 'equipment_categories', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM equipment_categories) ON COLUMNS(*))
    UNION ALL
    SELECT 'equipment_types', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM equipment_types) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily_losses_log', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM daily_losses_log) ON COLUMNS(*))
)
SELECT table_name, column_name, count(*) FILTER (NOT is_null) AS filled, count(*) FILTER (is_null) AS nulls
FROM cells
GROUP BY ALL
