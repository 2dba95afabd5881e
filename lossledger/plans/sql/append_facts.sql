-- uses: incremental_load, named_facts
FROM incremental_load
UNION ALL
SELECT conflict_id, side, impact_type, category, model, source_name, source_link_original, source_link_final, event_date
FROM named_facts
