-- uses: listed_links, apply_corrections, named_facts
WITH dropped AS (
    SELECT lower(country || category || model || link_original || action)
            .regexp_replace('[^\pL\pN_]', '', 'g') AS entry_key,
        link_original AS source_link_original, min(rule_id) AS rule_id
    FROM listed_links LEFT JOIN apply_corrections USING (page_id, block_pos, item_pos, link_pos)
    GROUP BY 1, 2
    HAVING bool_and(effect IS NOT DISTINCT FROM 'drop')
)
SELECT rule_id, entry_key, conflict_id, impacted_side_id, impact_type, equipment_category, equipment_type,
    source_name, source_link_original, source_link_final, event_date, loaded_at
FROM named_facts JOIN dropped USING (entry_key, source_link_original)
