-- uses: named_facts
SELECT side AS country_name, category AS c_eng_name, model AS series_number,
    source_link_original, impact_type, event_date
FROM named_facts
