WITH facts AS (
    SELECT countries_orgs.id IS NULL AS fact_side, equipment_categories.id IS NULL AS fact_category,
        equipment_types.id IS NULL AS fact_model,
        (equipment_category <> category_type_id) IS TRUE AS fact_category_mismatch,
        source_link_original IS NULL AS fact_link,
        (impact_type IN ('Destroyed', 'Sunk', 'Abandoned', 'Captured', 'Damaged')) IS NOT TRUE AS fact_outcome,
        (event_date BETWEEN DATE '2022-02-24' AND DATE '2022-12-31') IS FALSE AS fact_date
    FROM daily_losses_log
    LEFT JOIN countries_orgs ON countries_orgs.id = impacted_side_id
    LEFT JOIN equipment_categories ON equipment_categories.id = equipment_category
    LEFT JOIN equipment_types ON equipment_types.id = equipment_type
), models AS (
    SELECT (category_type_id IN (SELECT id FROM equipment_categories)) IS NOT TRUE AS model_category,
        country_of_origin_id IS NOT NULL
            AND country_of_origin_id NOT IN (SELECT id FROM countries_orgs) AS model_producer
    FROM equipment_types
), outcomes (check_name, failed) AS (
    FROM (UNPIVOT facts ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT models ON COLUMNS(*))
    UNION ALL SELECT 'country_name', full_name IS NOT NULL AND id > min(id) OVER (PARTITION BY full_name)
    FROM countries_orgs
    UNION ALL SELECT 'category_name', c_eng_name IS NOT NULL AND id > min(id) OVER (PARTITION BY c_eng_name)
    FROM equipment_categories
)
SELECT check_name, count(*) FILTER (failed) AS violations, count(*) AS checked FROM outcomes GROUP BY check_name
